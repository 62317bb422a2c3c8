"""Published tables: whole and partial replacement, failed writes, and values that folder names can't tell apart."""

import pytest
from pyspark.sql import functions as F

from metropanel.schemas import PUBLISHED_TABLES
from metropanel.sources.tables import SECTION_PARTS, Tables, publish_section


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_new_version_replaces_the_whole_table(spark, tmp_path):
    store = Tables(spark, str(tmp_path))
    assert store.version("t") == 0
    store.publish(spark.range(5), "t")
    store.publish(spark.range(2), "t")
    assert store.version("t") == 2
    assert store.read("t").count() == 2


def test_a_table_can_be_rebuilt_from_itself(spark, tmp_path):
    store = Tables(spark, str(tmp_path))
    store.publish(spark.range(3), "t")
    store.publish(store.read("t").withColumn("id", F.col("id") * 10), "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 10, 20]


def test_a_failed_write_leaves_the_previous_table(spark, tmp_path):
    store = Tables(spark, str(tmp_path))
    store.publish(spark.range(3), "t")
    broken = spark.range(3).withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.publish(broken, "t")
    assert store.version("t") == 1
    assert store.read("t").count() == 3


def test_a_section_keeps_blank_and_missing_markets_and_its_column_order(spark, tmp_path):
    store = Tables(spark, str(tmp_path))
    df = spark.createDataFrame([("1", 2020, 5), ("", 2020, 7), (None, 2020, 8), ("a/b=c", 2020, 9)], "geo_id string, year int, n int")
    publish_section(store, "section", df)
    assert store.read("section").columns == ["geo_id", "year", "n"]
    assert rows(store.read("section")) == rows(df)
    publish_section(store, "empty", df.limit(0))
    assert store.read("empty").count() == 0


def test_many_markets_share_few_folders_and_none_is_split(spark, tmp_path):
    store = Tables(spark, str(tmp_path))
    df = spark.range(3000).select((F.col("id") % 300).cast("string").alias("geo_id"), "id")
    publish_section(store, "section", df)
    assert rows(store.read("section")) == rows(df)
    folders = F.regexp_extract(F.input_file_name(), "part=([^/]*)/", 1)
    placed = store.read("section").select("geo_id", folders.alias("folder")).distinct().collect()
    assert len(placed) == 300
    assert 1 < len({row.folder for row in placed}) <= SECTION_PARTS


def test_missing_tables_are_created_and_others_stay(spark, tmp_path):
    store = Tables(spark, str(tmp_path))
    store.publish(spark.createDataFrame([("1", "a")], "geo_id string, geo_name string"), "market_lookup")
    store.ensure(PUBLISHED_TABLES)
    assert store.read("market_lookup").count() == 1
    assert store.read("market_trends").count() == 0
    assert store.read("market_trends").schema == PUBLISHED_TABLES["market_trends"]


def test_only_the_given_parts_are_replaced(spark, tmp_path):
    store, part = Tables(spark, str(tmp_path)), F.col("k")
    table = lambda *values: spark.createDataFrame(values, "k string, v int")
    store.publish(table(("a", 1), ("b", 2), ("c", 3)), "t", part)
    store.replace_parts(table(("b", 20), ("d", 40)), "t", part, "first")
    store.replace_parts(table(("b", 200)), "t", part)
    assert rows(store.read("t")) == [("a", 1), ("b", 200), ("c", 3), ("d", 40)]
    assert rows(store.read("t", ["b", "x"])) == [("b", 200)]
    assert store.has_batch("t", "first") and not store.has_batch("t", "second")
    store.publish(table(("z", 9)), "t", part)
    assert rows(store.read("t")) == [("z", 9)]
