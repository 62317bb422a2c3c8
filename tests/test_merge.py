"""Key-based replacement of stored rows by a batch."""

import datetime as dt

from metropanel.functions.periods import month_part
from metropanel.operators.merge import replace_keys
from metropanel.plans.trends import upsert_table
from metropanel.sources.tables import Tables


def test_replace_keys(spark):
    stored = spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 11), ("b", 1, 20), ("c", 1, 30)], "k string, m int, v int"
    )
    batch = spark.createDataFrame([("a", 1, 99), ("d", 1, 40), ("d", 1, 41)], "k string, m int, v int")
    merged = replace_keys(stored, batch, ["k", "m"])
    assert merged.columns == ["k", "m", "v"]
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("a", 1, 99), ("b", 1, 20), ("c", 1, 30), ("d", 1, 40), ("d", 1, 41),
    ]
    again = replace_keys(merged, batch, ["k", "m"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_upsert_replaces_keys_once_for_each_batch(spark, tmp_path):
    store = Tables(spark, str(tmp_path))
    schema = "geo_id string, month date, v int"
    jan, feb, mar = dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)
    store.publish(spark.createDataFrame([("a", jan, 1), ("a", feb, 2), ("b", feb, 3)], schema), "t", month_part())
    batch = lambda *rows: spark.createDataFrame(rows, schema)
    upsert_table(store, "t", batch(("a", feb, 20)), ["geo_id", "month"], "b1")
    upsert_table(store, "t", batch(("c", mar, 30)), ["geo_id", "month"], "b2")
    rows = [("a", jan, 1), ("a", feb, 20), ("b", feb, 3), ("c", mar, 30)]
    assert sorted(map(tuple, store.read("t").collect())) == rows
    upsert_table(store, "t", batch(("c", mar, 99)), ["geo_id", "month"], "b2")
    assert sorted(map(tuple, store.read("t").collect())) == rows
