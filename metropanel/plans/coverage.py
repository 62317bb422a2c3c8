"""Feed coverage: which feeds carry each market, and which carry the national row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.functions import codes
from metropanel.functions.periods import month_calendar
from metropanel.operators.geo import attach_geo_id, crosswalk_pairs
from metropanel.operators.reshape import unpivot_months
from metropanel.plans.housing import month_columns
from metropanel.plans.labor import area_code, labor_series_parse, national_rate_series
from metropanel.plans.markets import market_list
from metropanel.plans.permits import building_permits
from metropanel.plans.population import population_history
from metropanel.plans.sales import typed_rows
from metropanel.plans.demographics import market_multipliers
from metropanel.sources.feeds import Feeds

FEED_FLAGS = ["in_home_values", "in_rent", "in_labor", "in_permits", "in_population", "in_sales"]


def market_feed_coverage(markets: DataFrame, carriers: dict[str, DataFrame]) -> DataFrame:
    """One row per listed market with a flag per feed that carries it.

    ``carriers`` maps a flag name to a frame of geo_id values. All of them are tagged
    and combined in one aggregation, then joined to the market list once.
    """
    tagged = None
    for flag, ids in carriers.items():
        part = ids.select("geo_id", F.lit(flag).alias("flag")).where(F.col("geo_id").isNotNull())
        tagged = part if tagged is None else tagged.unionByName(part)
    flags = tagged.groupBy("geo_id").agg(
        *[F.max(F.col("flag") == flag).alias(flag) for flag in carriers]
    )
    joined = markets.select("geo_id").join(flags, "geo_id", "left")
    filled = [F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag in carriers]
    out = joined.select("geo_id", *filled)
    feeds = sum(F.col(flag).cast("int") for flag in FEED_FLAGS)
    return out.withColumn("feeds", feeds.cast("int")).select("geo_id", *FEED_FLAGS, "has_multiplier", "feeds")


def coverage_carriers(feeds: Feeds) -> dict[str, DataFrame]:
    pairs = crosswalk_pairs(feeds.table("region_crosswalk"))
    return {
        "in_home_values": attach_geo_id(feeds.table("home_values").select("RegionID"), pairs),
        "in_rent": attach_geo_id(feeds.table("rent_index").select("RegionID"), pairs),
        "in_labor": labor_series_parse(feeds.table("labor_metro")).select(
            codes.recode(area_code("series_id"), codes.LABOR_AREA_RECODES).alias("geo_id")
        ),
        "in_permits": building_permits(feeds.table("permit_lines")),
        "in_population": population_history(feeds.table("geo_enrichment")),
        "in_sales": typed_rows(feeds.table("sales_tracker")),
        "has_multiplier": market_multipliers(feeds.table("unemployment_multiplier")),
    }


def national_feed_rows(
    spark: SparkSession,
    home_values: DataFrame,
    rent_index: DataFrame,
    national_rates: DataFrame,
    sales: DataFrame,
    first: dt.date = dt.date(2012, 1, 1),
    last: dt.date = dt.date(2026, 12, 1),
) -> DataFrame:
    """Per month, whether each feed carries the national row comparisons need."""

    def national_cells(wide: DataFrame) -> DataFrame:
        row = wide.where(F.col("RegionID") == 102001)
        long = unpivot_months(row, ["RegionID"], month_columns(wide), "value")
        return long.where(F.col("value").isNotNull()).select("month").distinct()

    sets = {
        "home_value_national": national_cells(home_values),
        "rent_national": national_cells(rent_index),
        "labor_national": national_rates.where(F.col("unemployment_rate").isNotNull()).select("month").distinct(),
        "sales_national": sales.where(F.col("geo_id") == codes.NATIONAL_ID).select("month").distinct(),
    }
    out = month_calendar(spark, first, last)
    for flag, months in sets.items():
        out = out.join(months.withColumn(flag, F.lit(True)), "month", "left")
    return out.select("month", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in sets])


def market_feed_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return market_feed_coverage(market_list(feeds.table("market_list")), coverage_carriers(feeds))


def national_feed_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return national_feed_rows(
        spark,
        feeds.table("home_values"),
        feeds.table("rent_index"),
        national_rate_series(feeds.table("labor_national")),
        typed_rows(feeds.table("sales_tracker")),
    )
