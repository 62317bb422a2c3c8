"""Labor-force series: parsing the raw rows, the unemployment panel and its checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.functions import codes
from metropanel.functions.numbers import number, round_half_even
from metropanel.functions.text import strip
from metropanel.functions.periods import iso_date, month_start, year_period_month
from metropanel.plans.markets import market_list
from metropanel.sources.feeds import Feeds
from metropanel.sources.tables import work_store

MEASURES = {"03": "rate", "04": "unemployed", "05": "employed", "06": "labor_force"}


def labor_series_parse(raw: DataFrame) -> DataFrame:
    """Raw labor rows as clean text fields; ``short`` marks rows missing trailing fields."""
    year = strip("year")
    footnote = strip("footnote_codes")
    return raw.select(
        strip("series_id").alias("series_id"),
        F.when(year.rlike(r"^[+-]?\d+$"), year.try_cast("int")).alias("year"),
        strip("period").alias("period"),
        strip("value").alias("value"),
        F.when(footnote != "", footnote).alias("footnote_codes"),
        (F.col("value").isNull() | F.col("footnote_codes").isNull()).alias("short"),
    )


def area_code(series_id: Column | str) -> Column:
    """Characters 8 to 12 of a series id: the metro area code."""
    return F.substring(series_id, 8, 5)


def metro_rates(parsed: DataFrame, min_year: int = 2012) -> DataFrame:
    """Unadjusted unemployment-rate rows of the metro series, monthly periods only."""
    sid = F.col("series_id")
    keep = (
        (F.substring(sid, 3, 1) == "U")
        & sid.endswith("03")
        & (F.col("year") >= min_year)
        & F.col("period").rlike(r"^M(0[1-9]|1[0-2])$")
    )
    return parsed.where(keep).select(
        codes.recode(area_code(sid), codes.LABOR_AREA_RECODES).alias("geo_id"),
        year_period_month(F.col("year").cast("string"), "period").alias("month"),
        number("value").alias("unemployment_rate"),
    )


def national_rate_series(raw: DataFrame) -> DataFrame:
    """National monthly rate below the preamble, tagged with the national market id."""
    date = iso_date("observation_date")
    return raw.where(date.isNotNull()).select(
        F.lit(codes.NATIONAL_ID).alias("geo_id"),
        month_start(date).alias("month"),
        round_half_even("UNRATE", 2).alias("unemployment_rate"),
    )


def unemployment_panel(metro_raw: DataFrame, national_raw: DataFrame, markets: DataFrame, min_year: int = 2012) -> DataFrame:
    """Monthly unemployment rate of listed markets: metro series plus the national series.

    Repeated input rows stay repeated; the market list supplies the names.
    """
    rates = metro_rates(labor_series_parse(metro_raw), min_year).unionByName(national_rate_series(national_raw))
    named = rates.join(markets.select("geo_id", "geo_name"), "geo_id", "inner")
    return named.select("geo_id", "geo_name", "month", "unemployment_rate")


def short_labor_rows(parsed: DataFrame) -> DataFrame:
    """Labor rows that arrived with missing trailing fields."""
    return parsed.where(F.col("short"))


def labor_area_remap(parsed: DataFrame, raw_markets: DataFrame) -> DataFrame:
    """Every area code of the labor feed, its current market id and whether it is listed."""
    listed = raw_markets.select(codes.id_text("Geo_ID").alias("geo_id")).where(F.col("geo_id").isNotNull()).distinct()
    areas = parsed.where(F.col("series_id").isNotNull()).groupBy(area_code("series_id").alias("area_code")).agg(
        F.count_distinct("series_id").alias("series")
    )
    mapped = areas.withColumn("geo_id", codes.recode("area_code", codes.LABOR_AREA_RECODES))
    flagged = mapped.join(listed.withColumn("listed", F.lit(True)), "geo_id", "left")
    return flagged.select(
        "area_code",
        "geo_id",
        (F.col("geo_id") != F.col("area_code")).alias("recoded"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
        "series",
    )


def labor_area_names(parsed: DataFrame, areas: DataFrame, markets: DataFrame) -> DataFrame:
    """A name for every area code of the labor feed: the market list's, else the area catalogue's.

    Of several names that the catalogue has for a code, the smallest counts.
    """
    used = parsed.where(F.col("series_id").isNotNull()).select(area_code("series_id").alias("area_code")).distinct()
    names = areas.groupBy(F.substring("area_code", 5, 5).alias("area_code")).agg(F.min(strip(codes.clean_market_name("area_text"))).alias("area_name"))
    mapped = used.withColumn("geo_id", codes.recode("area_code", codes.LABOR_AREA_RECODES))
    joined = mapped.join(names, "area_code", "left").join(markets.select("geo_id", F.col("geo_name").alias("listed_name")), "geo_id", "left")
    return joined.select(
        "area_code",
        "geo_id",
        F.coalesce("listed_name", "area_name").alias("geo_name"),
        "area_name",
        F.when(F.col("listed_name").isNotNull(), F.lit("market_list")).when(F.col("area_name").isNotNull(), F.lit("labor_areas")).alias("source"),
    )


def labor_conflicts(parsed: DataFrame) -> DataFrame:
    """Observations delivered more than once, and whether the copies disagree."""
    grouped = parsed.groupBy("series_id", "year", "period").agg(
        F.count("*").alias("rows"), F.count_distinct("value").alias("distinct_values")
    )
    return grouped.where(F.col("rows") >= 2).withColumn("conflict", F.col("distinct_values") > 1)


def labor_measure_panel(parsed: DataFrame) -> DataFrame:
    """The four measures of each area, adjustment and month side by side (largest on repeats)."""
    rows = parsed.where(F.col("year").isNotNull() & F.col("period").rlike(r"^M(0[1-9]|1[0-2])$")).select(
        F.substring("series_id", 3, 1).alias("adjusted"),
        area_code("series_id").alias("area_code"),
        F.substring("series_id", -2, 2).alias("measure"),
        year_period_month(F.col("year").cast("string"), "period").alias("month"),
        number("value").alias("value"),
    )
    return rows.groupBy("area_code", "adjusted", "month").agg(
        *[F.max(F.when(F.col("measure") == code, F.col("value"))).alias(name) for code, name in MEASURES.items()]
    )


def seasonal_adjustment_gap(measures: DataFrame) -> DataFrame:
    """Seasonally adjusted minus unadjusted rate, where an area-month has both."""
    both = measures.groupBy("area_code", "month").agg(
        F.max(F.when(F.col("adjusted") == "S", F.col("rate"))).alias("adjusted_rate"),
        F.max(F.when(F.col("adjusted") == "U", F.col("rate"))).alias("unadjusted_rate"),
    )
    return both.where(F.col("adjusted_rate").isNotNull() & F.col("unadjusted_rate").isNotNull()).withColumn(
        "gap", F.col("adjusted_rate") - F.col("unadjusted_rate")
    )


def annual_unemployment_check(parsed: DataFrame) -> DataFrame:
    """Published annual average rate (M13) against the mean of the monthly rates."""
    rates = parsed.where(F.col("series_id").endswith("03")).withColumn("num", number("value"))
    annual = (
        rates.where((F.col("period") == "M13") & F.col("num").isNotNull())
        .groupBy("series_id", "year")
        .agg(F.max("num").alias("annual"))
    )
    monthly = (
        rates.where(F.col("period").rlike(r"^M(0[1-9]|1[0-2])$") & F.col("num").isNotNull())
        .select("series_id", "year", "period", "num")
        .distinct()
        .groupBy("series_id", "year")
        .agg(F.avg("num").alias("monthly_mean"), F.count_distinct("period").alias("months"))
    )
    joined = annual.join(monthly, ["series_id", "year"], "left")
    return joined.select(
        "series_id",
        "year",
        "annual",
        "monthly_mean",
        F.coalesce("months", F.lit(0)).cast("bigint").alias("months"),
        (F.col("annual") - F.col("monthly_mean")).alias("difference"),
    )


def unemployment_spread(panel: DataFrame) -> DataFrame:
    """Each market's monthly rate against the national rate of the same month.

    The national side has one row per month, so it is a small dimension the planner
    broadcasts.
    """
    rates = panel.groupBy("geo_id", "month").agg(F.avg("unemployment_rate").alias("rate"))
    national = rates.where(F.col("geo_id") == codes.NATIONAL_ID).select(
        "month", F.col("rate").alias("national_rate")
    )
    markets = rates.where(F.col("geo_id") != codes.NATIONAL_ID)
    joined = markets.join(national, "month", "inner")
    return joined.select("geo_id", "month", "rate", "national_rate", (F.col("rate") - F.col("national_rate")).alias("spread"))


# Jobs over a feed folder.

def labor_series_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return labor_series_parse(Feeds(spark, folder).table("labor_metro"))


def national_rate_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return national_rate_series(Feeds(spark, folder).table("labor_national"))


def unemployment_panel_job(spark: SparkSession, folder: str, min_year: int = 2012) -> DataFrame:
    """The unemployment panel; rows that arrived short are published as labor_short_rows."""
    feeds = Feeds(spark, folder)
    work_store(spark, folder).publish(short_labor_rows(labor_series_parse(feeds.table("labor_metro"))), "labor_short_rows")
    return unemployment_panel(
        feeds.table("labor_metro"), feeds.table("labor_national"), market_list(feeds.table("market_list")), min_year
    )


def labor_area_remap_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return labor_area_remap(labor_series_parse(feeds.table("labor_metro")), feeds.table("market_list"))


def labor_area_names_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return labor_area_names(labor_series_parse(feeds.table("labor_metro")), feeds.table("labor_areas"), market_list(feeds.table("market_list")))


def labor_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return labor_conflicts(labor_series_parse_job(spark, folder))


def labor_measure_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return labor_measure_panel(labor_series_parse_job(spark, folder))


def seasonal_adjustment_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_adjustment_gap(labor_measure_panel_job(spark, folder))


def annual_unemployment_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return annual_unemployment_check(labor_series_parse_job(spark, folder))


def unemployment_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    panel = unemployment_panel(
        feeds.table("labor_metro"), feeds.table("labor_national"), market_list(feeds.table("market_list"))
    )
    return unemployment_spread(panel)
