"""Laws the jobs promise, checked on the small dirty tables."""

import pytest
from pyspark.sql import functions as F

from metropanel.plans import housing, markets, permits, population
from metropanel.schemas import PERMIT_COUNTS
from metropanel.sources.feeds import Feeds


@pytest.fixture
def folder(data_root):
    return str(data_root / "odd")


def test_market_list_has_one_row_per_distinct_id(spark, folder):
    raw = Feeds(spark, folder).table("market_list")
    assert markets.market_list_job(spark, folder).count() == raw.select("Geo_ID").distinct().count()


def test_population_has_eleven_years_per_geography(spark, folder):
    counts = population.population_job(spark, folder).groupBy("geo_id").count()
    assert {r["count"] for r in counts.collect()} == {11}


def test_metric_long_has_rows_times_months(spark, folder):
    feeds = Feeds(spark, folder)
    expected = sum(
        feeds.table(t).count() * len(housing.month_columns(feeds.table(t))) for t in ("home_values", "rent_index")
    )
    assert housing.metric_long_job(spark, folder).count() == expected


def test_yearly_permits_add_up_to_monthly(spark, folder):
    monthly = permits.building_permits_job(spark, folder)
    yearly = permits.permits_by_year(monthly)

    def totals(df):
        return df.agg(*[F.sum(c).alias(c) for c in PERMIT_COUNTS]).first().asDict()

    assert totals(yearly) == totals(monthly)


def test_dedupe_keeps_every_key_once(spark, folder):
    deduped = permits.permit_dedupe_job(spark, folder)
    keys = ["geo_id", "month"]
    assert deduped.groupBy(*keys).count().where("count > 1").count() == 0
    all_keys = permits.building_permits_job(spark, folder).select(*keys).distinct()
    assert all_keys.join(deduped.select(*keys), keys, "left_anti").count() == 0
