"""Sales feed typing rules on hand-made rows (all values are made up for the test)."""

import datetime as dt

from metropanel import schemas
from metropanel.plans.sales import (
    market_changes,
    market_rows,
    national_comparison,
    newest_revisions,
    sales_feed_typed,
    sales_quarantine,
    sales_revision_impact,
    sales_versions,
    subregion_report,
    typed_rows,
)

T0 = dt.datetime(2021, 1, 5, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2021, 2, 5, tzinfo=dt.timezone.utc)


def row(table_id, period, price, updated=T0, new_listings=1.0, median_dom=10.0, parent="Alder, TX metro area", **more):
    values = {name: None for name in schemas.SALES_TRACKER.fieldNames()}
    values.update(
        table_id=table_id, region_type="metro", region="Alder", period_begin=period,
        parent_metro_region=parent, median_sale_price=price, last_updated=updated,
        new_listings=new_listings, median_dom=median_dom,
    )
    values.update(more)
    return tuple(values[n] for n in schemas.SALES_TRACKER.fieldNames())


def test_quarantine_reasons_in_order(spark):
    raw = spark.createDataFrame(
        [row(None, "bad", "$1K"), row(1, "2020-02-30", "x"), row(1, "1/1/20", "250K"), row(1, "1/1/20", ""),
         row(1, "1/1/20", None), row(1, "2020-01-01", "$1,200.5K")],
        schemas.SALES_TRACKER,
    )
    got = sorted((r.table_id or 0, r.period_begin, r.reason) for r in sales_quarantine(raw).collect())
    assert got == [(0, "bad", "null_id"), (1, "1/1/20", "bad_price"), (1, "2020-02-30", "bad_period")]


def test_newest_revision_and_recodes(spark):
    raw = spark.createDataFrame(
        [
            row(31084, "2020-01-01", "$300K", updated=T0),
            row(31084, "1/1/2020", "$310K", updated=T1),
            row(31084, "1/1/20", "$320K", updated=T1, new_listings=2.0),
            row(1400, "2020-01-01", "$250.5K", parent=None),
        ],
        schemas.SALES_TRACKER,
    )
    got = {(r.geo_id, r.month): (r.geo_name, r.median_sale_price, r.new_listings) for r in sales_feed_typed(raw).collect()}
    assert got == {
        ("31080", dt.date(2020, 1, 1)): ("Alder, TX metro area", 320000.0, 2.0),
        ("99999", dt.date(2020, 1, 1)): ("United States", 250500.0, 1.0),
    }


def test_market_changes_keeps_three_months_and_changes_of_the_newest(spark):
    months = [f"2020-{m:02d}-01" for m in range(1, 13)] + ["2021-01-01", "2021-03-01"]
    raw = [
        row(5, month, f"${200 + k}K", new_listings=2.675, price_drops=0.25, price_drops_mom=0.012345, price_drops_yoy=-0.5, median_dom_yoy=3.0)
        for k, month in enumerate(months)
    ]
    raw += [row(6, "2020-01-01", "$1K", region_type="zip code")]
    current = newest_revisions(typed_rows(market_rows(spark.createDataFrame(raw, schemas.SALES_TRACKER))))
    got = {r.month: r for r in market_changes(current).collect()}
    newest, before, year_back = dt.date(2021, 3, 1), dt.date(2021, 1, 1), dt.date(2020, 2, 1)
    assert set(got) == {newest, before, year_back}
    assert [got[m].median_sale_price for m in (newest, before, year_back)] == [213000.0, 212000.0, 201000.0]
    assert all((r.geo_id, r.new_listings, r.price_drops) == ("5", 2.68, "25.0%") for r in got.values())
    assert (got[newest].price_drops_month_change, got[newest].price_drops_year_change, got[newest].dom_year_change) == ("1.23%", "-50.0%", 3.0)
    assert (got[before].price_drops_month_change, got[before].dom_year_change) == (None, None)


def test_national_comparison_pairs_months_and_names_markets(spark):
    raw = [
        row(1400, "2020-01-01", "$300K", parent=None, region_type="national", months_of_supply=2.0),
        row(1400, "2020-03-01", "$320K", parent=None, region_type="national", months_of_supply=None),
        row(5, "2020-01-01", "$100K", parent="Old name", months_of_supply=1.125),
        row(5, "2020-02-01", "$110K", parent="New name"),
        row(5, "2020-03-01", "$120K", parent=None, months_of_supply=4.0),
        row(6, "2020-01-01", "$90K", parent=None),
    ]
    current = newest_revisions(typed_rows(market_rows(spark.createDataFrame(raw, schemas.SALES_TRACKER))))
    got = sorted(tuple(r) for r in national_comparison(current).collect())
    assert got == [
        ("5", "New name", dt.date(2020, 1, 1), 2, 100000.0, 300000.0, 1.12, 2.0),
        ("5", "New name", dt.date(2020, 3, 1), 1, 120000.0, 320000.0, 4.0, None),
        ("6", None, dt.date(2020, 1, 1), 1, 90000.0, 300000.0, None, 2.0),
    ]


def test_a_market_keeps_revisions_of_another_type(spark):
    raw = [row(5, "2020-01-01", "$1K"), row(5, "2020-01-01", "$2K", updated=T1, region_type="county"), row(6, "2020-01-01", "$3K", region_type="county")]
    assert sorted(r.median_sale_price for r in market_rows(spark.createDataFrame(raw, schemas.SALES_TRACKER)).collect()) == ["$1K", "$2K"]


def test_ties_are_decided_by_the_delivered_text(spark):
    raw = [row(5, "2020-01-01", "$250K"), row(5, "2020-01-01", "$99K"), row(5, "1/1/2020", "$999K")]
    assert sales_feed_typed(spark.createDataFrame(raw, schemas.SALES_TRACKER)).first().median_sale_price == 99000.0


REVISIONS = [
    row(5, "2020-01-01", "$100K", median_dom=0.0, months_of_supply=2.0),
    row(5, "2020-01-01", "$500K", updated=T0 + dt.timedelta(days=1), median_dom=9.0, months_of_supply=None),
    row(5, "2020-01-01", "$110K", updated=T1, median_dom=5.0, months_of_supply=2.0),
    row(5, "2020-02-01", "$200K", months_of_supply=None),
    row(6, "2020-01-01", "$1K", region_type="city"),
]


def test_revision_impact_compares_first_and_latest(spark):
    table = lambda rows: typed_rows(spark.createDataFrame(rows, schemas.SALES_TRACKER))
    expected = {
        ("5", "median_sale_price"): (2, 1, 0.1, 0.1), ("5", "median_dom"): (1, 0, None, None), ("5", "new_listings"): (2, 0, None, None),
        ("5", "price_drops"): (0, 0, None, None), ("5", "months_of_supply"): (1, 0, None, None),
    }
    for rows in (REVISIONS, REVISIONS[::-1] * 2, [r for k, r in enumerate(REVISIONS) if k != 1]):
        found = {(r.geo_id, r.measure): (r.months, r.revised, r.mean_change and round(r.mean_change, 9), r.largest_change and round(r.largest_change, 9)) for r in sales_revision_impact(table(rows)).collect()}
        assert found == expected


def test_versions_tell_what_was_current_at_any_time(spark):
    versions = sales_versions(typed_rows(spark.createDataFrame(REVISIONS * 2, schemas.SALES_TRACKER))).collect()
    assert sorted(r.version for r in versions if r.table_id == 5) == [1, 1, 2, 3]
    for day in (0, 1, 20, 40):
        at = T0 + dt.timedelta(days=day)
        known = spark.createDataFrame([r for r in REVISIONS if r[-1] <= at], schemas.SALES_TRACKER)
        now = at.replace(tzinfo=None)
        stamp = lambda value: value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
        current = {(r.geo_id, r.month, r.median_sale_price) for r in versions if stamp(r.valid_from) <= now and (r.valid_to is None or stamp(r.valid_to) > now)}
        assert current == {(r.geo_id, r.month, r.median_sale_price) for r in sales_feed_typed(known).collect()}


def test_subregions_stand_beside_their_metro(spark):
    part = lambda key, price, code=31084, kind="zip code", **more: row(key, "2020-01-01", price, region_type=kind, parent_metro_region_metro_code=code, **more)
    raw = [row(31084, "2020-01-01", "$200K", median_sale_price_yoy=0.1, months_of_supply=None), part(1, "$100K", median_sale_price_yoy=0.3, median_dom=12.0, months_of_supply=1.0)]
    raw += [part(2, "$300K"), part(3, None), part(4, "$300K"), part(5, "$50K", kind="city"), part(6, "$70K", code=777), part(7, "$1K", code=None)]
    found = {r.region_id: r for r in subregion_report(newest_revisions(typed_rows(spark.createDataFrame(raw, schemas.SALES_TRACKER)))).collect()}
    assert set(found) == set(range(1, 7))
    one = found[1]
    assert (one.geo_id, one.price_ratio, round(one.growth_gap, 9), one.dom_gap, one.supply_gap) == ("31080", 0.5, 0.2, 2.0, None)
    assert [found[k].price_rank for k in range(1, 7)] == [3, 1, None, 1, 1, 1]
    assert (found[6].price_ratio, found[6].dom_gap) == (None, None)
