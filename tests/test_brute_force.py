"""Jobs without an exact SQL statement, and core operators, against brute force."""

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metropanel.operators.picks import best_per_key
from metropanel.plans.housing import home_value_drawdown
from metropanel.plans.permits import permits_rolling_12m
from metropanel.plans.sales import newest_revisions, sale_price_quantiles, subregion_counts, typed_rows
from metropanel.sources.feeds import Feeds

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_sale_price_quantiles_within_rank_bound(spark, data_root):
    feeds = Feeds(spark, str(data_root / "odd"))
    current = newest_revisions(typed_rows(feeds.table("sales_tracker")))
    got = {r.month: r for r in sale_price_quantiles(current).collect()}
    prices = (
        current.where((F.col("region_type") == "metro") & F.col("median_sale_price").isNotNull())
        .select("month", "median_sale_price")
        .toPandas()
    )
    assert set(got) == set(prices["month"])
    for month, group in prices.groupby("month"):
        values = sorted(group["median_sale_price"])
        n = len(values)
        row = got[month]
        assert row.markets == n
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            tolerance = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (month, q, value)
            assert min(abs(r - target) for r in ranks) <= tolerance, (month, q, value, target)


def test_subregion_counts_exact(spark, data_root):
    raw = Feeds(spark, str(data_root / "odd")).table("sales_tracker")
    got = {r.parent_code: (r.subregions, r.rows) for r in subregion_counts(raw).collect()}
    pdf = raw.select("table_id", "region_type", "parent_metro_region_metro_code").toPandas()
    sub = pdf[~pdf.region_type.isin(["metro", "national"]) & pdf.parent_metro_region_metro_code.notna()]
    want = {
        int(code): (g.table_id.dropna().nunique(), len(g))
        for code, g in sub.groupby("parent_metro_region_metro_code")
    }
    assert got == want


values = st.one_of(st.none(), st.integers(min_value=0, max_value=3))


@SLOW
@given(st.lists(st.tuples(st.integers(0, 3), values, values, st.integers(0, 5)), min_size=1, max_size=40))
def test_best_per_key_is_the_maximum(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int, c int")
    got = {r.k: (r.a, r.b, r.c) for r in best_per_key(df, ["k"], ["a", "b"]).collect()}

    def rank(row):
        # nulls rank lowest, then every column in order
        return tuple((v is not None, v if v is not None else 0) for v in row[1:])

    want = {}
    for row in rows:
        if row[0] not in want or rank(row) > rank((row[0], *want[row[0]])):
            want[row[0]] = row[1:]
    assert got == want


@SLOW
@given(st.lists(st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(0, 50))), min_size=1, max_size=30, unique_by=lambda t: t[0]))
def test_rolling_twelve_months(spark, rows):
    base = dt.date(2014, 1, 1)
    months = [dt.date(base.year + (base.month - 1 + m) // 12, (base.month - 1 + m) % 12 + 1, 1) for m, _ in rows]
    data = [("1", "x", month, u, None, None, None) for month, (_, u) in zip(months, rows)]
    df = spark.createDataFrame(
        data, "geo_id string, geo_name string, month date, permit_1unit bigint, permit_2unit bigint, "
        "permit_3to4unit bigint, permit_5plus bigint"
    )
    got = {r.month: (r.units, r.units_12m, r.months_12m) for r in permits_rolling_12m(df).collect()}
    index = {month: m for month, (m, _) in zip(months, rows)}
    for month, (m, units) in zip(months, rows):
        window = [u for mm, u in rows if m - 11 <= mm <= m and u is not None]
        assert got[month] == (units, sum(window) if window else None, len(window))
    assert set(got) == set(index)


@SLOW
@given(st.lists(st.floats(min_value=1, max_value=1000, allow_nan=False), min_size=1, max_size=25))
def test_drawdown_against_all_pairs(spark, series):
    months = [dt.date(2014 + i // 12, i % 12 + 1, 1) for i in range(len(series))]
    panel = spark.createDataFrame(
        [("1", "x", m, v, None) for m, v in zip(months, series)],
        "geo_id string, geo_name string, month date, home_value double, average_rent double",
    )
    got = home_value_drawdown(panel).collect()
    if len(series) < 2:
        assert got == []
        return
    best = None
    for t in range(len(series)):
        for p in range(t + 1):
            fall = (series[p] - series[t]) / series[p]
            key = (fall, -t, -p)
            if best is None or key > best[0]:
                best = (key, p, t)
    (fall, _, _), p, t = best
    row = got[0]
    assert math.isclose(row.drawdown, max(fall, 0.0), rel_tol=1e-12, abs_tol=1e-15)
    if fall > 0:
        assert (row.peak_month, row.trough_month) == (months[p], months[t])
    else:
        assert row.peak_month is None and row.trough_month is None


def test_results_do_not_depend_on_partitioning(spark, data_root):
    feeds = Feeds(spark, str(data_root / "odd"))
    raw = feeds.table("sales_tracker")
    one = newest_revisions(typed_rows(raw.coalesce(1)))
    many = newest_revisions(typed_rows(raw.repartition(13)))
    a, b = (pd.DataFrame(df.collect(), columns=df.columns).sort_values(["table_id", "month"], ignore_index=True) for df in (one, many))
    pd.testing.assert_frame_equal(a, b)
