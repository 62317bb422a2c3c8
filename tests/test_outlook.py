"""Forecasts, indicators, estimates and the market history against plain loops, on made-up series."""

import datetime as dt
import math
import random
import statistics

import pytest

from metropanel.plans import outlook

PANEL = "geo_id string, geo_name string, month date, home_value double, average_rent double"


def month(k: int) -> dt.date:
    return dt.date(2014 + k // 12, k % 12 + 1, 1)


def series(seed: int, months: int, gaps: float = 0.05) -> dict[int, float]:
    pick = random.Random(seed)
    value, found = 200_000.0, {}
    for k in range(months):
        value *= 1.003 + 0.004 * math.sin(k * math.pi / 6) + pick.gauss(0, 0.002)
        if pick.random() > gaps or k == months - 1:
            found[k] = value
    return found


def panel(spark, of: dict[str, dict[int, float]], rents: dict[str, dict[int, float]] | None = None):
    rows = [(geo, geo, month(k), value, (rents or {}).get(geo, {}).get(k)) for geo, values in of.items() for k, value in values.items()]
    return spark.createDataFrame(rows, PANEL)


def test_forecast_beats_the_plain_trend_and_never_looks_ahead(spark):
    of = {f"m{k}": series(k, 90) for k in range(12)} | {"young": series(50, 35), "old": series(51, 40) | {3: 0.0, 5: None}}
    found = {(r.geo_id, r.month): r for r in outlook.home_value_forecast(panel(spark, of)).collect()}
    assert {geo for geo, _ in found} == set(of) - {"young"} and len(found) == 24 * 13
    assert all(r.forecast > 0 for r in found.values())
    errors, plain = [], []
    for geo in list(of)[:12]:
        values, last = of[geo], 89
        base = sorted(k for k in values if k <= last - 12)
        growth = math.log(values[base[-1]] / values[base[0]]) / (base[-1] - base[0])
        for k in range(last - 11, last + 1):
            row = found[geo, month(k)]
            assert row.kind == "backtest" and row.actual == values.get(k)
            if row.actual:
                errors.append(abs(row.forecast - row.actual) / row.actual)
                plain.append(abs(values[base[-1]] * math.exp(growth * (k - base[-1])) - row.actual) / row.actual)
    assert statistics.median(errors) < 0.7 * statistics.median(plain)
    changed = {geo: {k: v and v * (1.5 if k > max(values) - 12 else 1) for k, v in values.items()} for geo, values in of.items()}
    for r in outlook.home_value_forecast(panel(spark, changed)).where("kind = 'backtest'").collect():
        assert r.forecast == pytest.approx(found[r.geo_id, r.month].forecast)


def pearson(pairs):
    x, y = zip(*pairs)
    mx, my = statistics.fmean(x), statistics.fmean(y)
    return sum((a - mx) * (b - my) for a, b in pairs) / math.sqrt(sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y))


def test_leading_indicators_equal_a_plain_loop(spark):
    pick = random.Random(2)
    growth = {k: pick.gauss(0, 1) for k in range(60) if k % 17}
    led = {k - 5: growth[k] + pick.gauss(0, 0.3) for k in growth if k % 11}
    measures = {"led": led, "flat": dict.fromkeys(range(60), 1.0), "short": {k: pick.random() for k in range(20)}, "yearly": {k: float(k % 12) for k in range(-12, 60)}}
    rows = [("a", dt.date(2014 + k // 12, k % 12 + 1, 1), name, value) for name, values in measures.items() for k, value in values.items()]
    grown = spark.createDataFrame([("a", month(k), v) for k, v in growth.items()] + [("a", month(70), None)], "geo_id string, month date, growth double")
    found = {r.indicator: r for r in outlook.leading_indicators(grown, spark.createDataFrame(rows, "geo_id string, month date, measure string, value double")).collect()}
    assert set(found) == {"led", "yearly"}
    for name, row in found.items():
        best = None
        for lag in range(13):
            pairs = [(measures[name][k - lag], growth[k]) for k in growth if k - lag in measures[name]]
            if len(pairs) >= 24 and (best is None or abs(pearson(pairs)) > abs(best[1]) + 1e-12):
                best = (lag, pearson(pairs), len(pairs))
        assert (row.lag, row.months) == (best[0], best[2]) and row.correlation == pytest.approx(best[1])
    assert found["led"].lag == 5


def test_seasonal_factors_equal_a_plain_loop(spark):
    values = {k: (100 + k) * (1 + 0.2 * math.sin(k * math.pi / 6)) for k in range(60) if k != 30}
    few = {k: 5.0 for k in range(15)}
    rows = [("a", month(k), "permits", v) for k, v in values.items()] + [("b", month(k), "permits", v) for k, v in few.items()]
    rows += [("99999", month(k), "unemployment_rate", 4.0) for k in range(3)]
    measures = spark.createDataFrame(rows, "geo_id string, month date, measure string, value double")
    found = {(r.geo_id, r.month): r for r in outlook.seasonally_adjusted_measures(measures).collect()}
    assert {geo for geo, _ in found} == {"a", "99999"}
    assert found["99999", month(1)].factor == 1 and found["99999", month(1)].adjusted == 4
    trend = {k: (values[k - 6] / 2 + sum(values[j] for j in range(k - 5, k + 6)) + values[k + 6] / 2) / 12 for k in values if all(j in values for j in range(k - 6, k + 7))}
    ratios = [statistics.fmean(values[k] / trend[k] for k in trend if k % 12 == c) for c in range(12)]
    for k in values:
        row, factor = found["a", month(k)], ratios[k % 12] / statistics.fmean(ratios)
        assert row.trend == (pytest.approx(trend[k]) if k in trend else None)
        assert row.factor == pytest.approx(factor) and row.adjusted == pytest.approx(values[k] / factor)


def test_a_market_never_sees_its_own_rents(spark):
    pick = random.Random(3)
    of = {f"m{k}": {0: 1e5 * (k + 2), 1: 1e5 * (k + 2)} for k in range(20)} | {"99999": {0: 3e5}, "worthless": {0: 0.0}}
    rents = {geo: {0: 0.005 * values[0] * math.exp(pick.gauss(0, 0.1))} for geo, values in of.items() if geo != "m3" and values[0]}
    rents["m4"][1] = 900.0
    before = {(r.geo_id, r.month): r.estimate for r in outlook.rent_estimate(panel(spark, of, rents)).collect()}
    assert {geo for geo, at in before if at == month(0)} == {f"m{k}" for k in range(20)}
    assert {geo for geo, at in before if at == month(1)} == {f"m{k}" for k in range(20)} - {"m4"}
    errors = [abs(before[geo, month(0)] - r[0]) / r[0] for geo, r in rents.items() if geo.startswith("m")]
    assert statistics.median(errors) < 0.15
    rents["m7"][0] *= 50
    after = {(r.geo_id, r.month): r.estimate for r in outlook.rent_estimate(panel(spark, of, rents)).collect()}
    assert after["m7", month(0)] == pytest.approx(before["m7", month(0)]) and after["m8", month(0)] > before["m8", month(0)]


def test_no_feed_removes_a_month_that_another_has(spark):
    at = lambda *ks: [(geo, month(k)) for geo in ("1", "2") for k in ks]
    markets = spark.createDataFrame([("1", "One"), ("2", "Two")], "geo_id string, geo_name string")
    housing = spark.createDataFrame([(*key, v, None) for key in at(0, 1) for v in (10.0, 20.0, None)], "geo_id string, month date, home_value double, average_rent double")
    rates = spark.createDataFrame([(*key, 5.0) for key in at(1, 2)], "geo_id string, month date, unemployment_rate double")
    permits = spark.createDataFrame([(*key, 3, None, 4, None) for key in at(3)] + [("9", month(0), 1, 1, 1, 1), ("1", month(4), None, None, None, None)],
                                    "geo_id string, month date, permit_1unit bigint, permit_2unit bigint, permit_3to4unit bigint, permit_5plus bigint")
    sales = spark.createDataFrame([(*key, kind, 7.0, 1.0, 2.0, 3.0, 0.5) for key in at(-1, 5) for kind in ("metro",)] + [("1", month(6), "city", 1.0, 1.0, 1.0, 1.0, 1.0)],
                                  "geo_id string, month date, region_type string, median_sale_price double, median_dom double, new_listings double, months_of_supply double, price_drops double")
    people = spark.createDataFrame([("1", 2014, 1000), ("2", 2013, 5)], "geo_id string, year int, population bigint")
    feeds = [housing, rates, permits, sales]
    history = lambda parts: {(r.geo_id, r.month): r for r in outlook.market_history(markets, *parts, people).collect()}
    full = history(feeds)
    assert set(full) == {*at(0, 1, 2, 3, 5), ("1", month(4))}
    row = full["1", month(1)]
    assert (row.geo_name, row.home_value, row.unemployment_rate, row.permits, row.population) == ("One", 15.0, 5.0, None, 1000)
    assert full["2", month(3)].permits == 7 and full["2", month(3)].population is None and full["1", month(4)].permits is None
    assert full["1", month(5)].share_of_price_cuts == 0.5
    for k, keys in enumerate([at(0), at(2), [*at(3), ("1", month(4))], at(5)]):
        assert set(full) - set(history([df.limit(0) if n == k else df for n, df in enumerate(feeds)])) == set(keys)
