"""Home values and rents: from wide monthly files to a long market panel, and the
analyses that read that panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.functions import codes
from metropanel.functions.numbers import safe_ratio
from metropanel.functions.periods import month_index
from metropanel.operators.geo import attach_geo_id, crosswalk_pairs, restrict_to_markets
from metropanel.operators.picks import top_k
from metropanel.operators.reshape import month_of_column, unpivot_months
from metropanel.plans.markets import market_attributes, market_list
from metropanel.sources.feeds import Feeds

ID_COLUMNS = {"RegionID", "SizeRank", "RegionName", "RegionType", "StateName"}


def month_columns(wide: DataFrame) -> list[str]:
    return [c for c in wide.columns if c not in ID_COLUMNS]


def metric_long(home_values: DataFrame, rent_index: DataFrame) -> DataFrame:
    """Both wide files as one long table: metric, region, month and cell, every month."""
    parts = []
    for wide, metric in ((home_values, "home_value"), (rent_index, "average_rent")):
        long = unpivot_months(wide, ["RegionID", "RegionName"], month_columns(wide), "value")
        parts.append(
            long.select(
                F.lit(metric).alias("metric"),
                F.col("RegionID").alias("region_id"),
                F.col("RegionName").alias("region_name"),
                "month",
                "value",
            )
        )
    return parts[0].unionByName(parts[1])


def _month_cells(months: list, home_cols: dict, rent_cols: dict) -> list[Column]:
    return [
        F.struct(
            F.lit(month).alias("month"),
            F.col(f"h.{home_cols[month]}").alias("home_value"),
            (F.col(f"r.{rent_cols[month]}") if month in rent_cols else F.lit(None).cast("double")).alias(
                "average_rent"
            ),
        )
        for month in months
    ]


def housing_panel(
    home_values: DataFrame,
    rent_index: DataFrame,
    crosswalk: DataFrame,
    markets: DataFrame,
    min_year: int = 2014,
) -> DataFrame:
    """One row per listed home-value region and month from ``min_year``, with the rent
    of the same market and month.

    Home and rent regions are paired per market while still wide (a few rows per
    market), and each pairing is then expanded once into months. That replaces a
    shuffle join of two long tables on (geo_id, month) with a join of the region rows.
    Months the rent file does not carry are emitted only by a home row's first rent
    partner (or by the home row alone when it has none), so they appear once per home
    region, exactly as a long left join would give them.
    """
    pairs = crosswalk_pairs(crosswalk)
    home_cols = {month_of_column(c): c for c in month_columns(home_values)}
    rent_cols = {month_of_column(c): c for c in month_columns(rent_index)}
    home_months = sorted(m for m in home_cols if m.year >= min_year)
    if not home_months:
        raise ValueError(f"no home-value months from {min_year} on")
    shared = [m for m in home_months if m in rent_cols]
    home_only = [m for m in home_months if m not in rent_cols]

    home = restrict_to_markets(attach_geo_id(home_values, pairs), markets).alias("h")
    rent = restrict_to_markets(attach_geo_id(rent_index, pairs), markets)
    first_partner = rent.groupBy("geo_id").agg(F.min("RegionID").alias("first_rent_region"))
    rent = rent.join(first_partner, "geo_id").alias("r")

    paired = home.join(rent, F.col("h.geo_id") == F.col("r.geo_id"), "left")
    leads = F.col("r.RegionID").isNull() | (F.col("r.RegionID") == F.col("r.first_rent_region"))
    shared_cells = _month_cells(shared, home_cols, rent_cols)
    if home_only:
        only = F.array(*_month_cells(home_only, home_cols, {}))
        tail = F.when(leads, only).otherwise(F.slice(only, 1, 0))
        cells = F.concat(F.array(*shared_cells), tail) if shared_cells else tail
    else:
        cells = F.array(*shared_cells)
    panel = paired.select(
        F.col("h.geo_id").alias("geo_id"), F.col("h.RegionName").alias("geo_name"), F.inline(cells)
    )
    return panel.select("geo_id", "geo_name", "month", "home_value", "average_rent")


def region_to_market(home_values: DataFrame, rent_index: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every feed region with the market it maps to, the smallest of several, and how many."""
    regions = (
        home_values.select(F.lit("home_value").alias("metric"), "RegionID", "RegionName")
        .unionByName(rent_index.select(F.lit("average_rent").alias("metric"), "RegionID", "RegionName"))
        .groupBy("metric", F.col("RegionID").alias("region_id"))
        .agg(F.min("RegionName").alias("region_name"))
    )
    targets = (
        crosswalk_pairs(crosswalk)
        .groupBy("region_key")
        .agg(F.min("geo_id").alias("geo_id"), F.count("*").alias("candidates"))
    )
    joined = regions.join(targets, regions["region_id"].cast("string") == targets["region_key"], "left")
    return joined.select(
        "metric",
        "region_id",
        "region_name",
        "geo_id",
        F.col("geo_id").isNotNull().alias("mapped"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


def housing_unlisted_regions(home_values: DataFrame, crosswalk: DataFrame, raw_markets: DataFrame) -> DataFrame:
    """Home-value regions whose crosswalk market is missing from the market list."""
    listed = raw_markets.select(codes.id_text("Geo_ID").alias("geo_id")).where(F.col("geo_id").isNotNull())
    regions = home_values.groupBy(F.col("RegionID").alias("region_id")).agg(
        F.min("RegionName").alias("region_name")
    )
    mapped = attach_geo_id(regions, crosswalk_pairs(crosswalk), "region_id")
    return mapped.join(listed, "geo_id", "left_anti").select("region_id", "geo_id", "region_name").distinct()


def crosswalk_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Regions mapped to several markets and markets reached from several regions."""
    pairs = crosswalk_pairs(crosswalk)
    by_region = pairs.groupBy(F.col("region_key").alias("id")).agg(F.count("*").alias("partners"))
    by_market = pairs.groupBy(F.col("geo_id").alias("id")).agg(F.count("*").alias("partners"))
    return (
        by_region.where(F.col("partners") >= 2).select(F.lit("region").alias("side"), "id", "partners")
        .unionByName(by_market.where(F.col("partners") >= 2).select(F.lit("market").alias("side"), "id", "partners"))
    )


def market_month_values(panel: DataFrame, measure: str) -> DataFrame:
    """Mean of the non-null values per market and month (null when all are null)."""
    return panel.groupBy("geo_id", "month").agg(F.avg(measure).alias("value"))


def year_over_year(panel: DataFrame, measure: str) -> DataFrame:
    """Per market and month, the mean value over the value exactly twelve months
    earlier, minus one; months without either are left out."""
    values = market_month_values(panel, measure).where(F.col("value").isNotNull())
    idx = month_index("month")
    year_ago = Window.partitionBy("geo_id").orderBy(idx).rangeBetween(-12, -12)
    with_prior = values.withColumn("prior", F.first("value").over(year_ago))
    return with_prior.where(F.col("prior").isNotNull()).select(
        "geo_id", "month", "value", (safe_ratio("value", "prior") - F.lit(1.0)).alias("growth")
    )


def home_value_growth(panel: DataFrame) -> DataFrame:
    """Value over the same market's value exactly twelve months earlier, minus one."""
    return year_over_year(panel, "home_value")


def rent_growth(panel: DataFrame) -> DataFrame:
    """Year-over-year change of each market's average rent."""
    return year_over_year(panel, "average_rent")


def price_to_income(panel: DataFrame, attributes: DataFrame) -> DataFrame:
    """Home value over median household income, at each market's newest valued month."""
    monthly = market_month_values(panel, "home_value").where(F.col("value").isNotNull())
    newest = monthly.groupBy("geo_id").agg(F.max_by(F.struct("month", "value"), F.col("month")).alias("n"))
    joined = newest.join(attributes.select("geo_id", "median_income"), "geo_id", "inner")
    return joined.select(
        "geo_id",
        F.col("n.month").alias("month"),
        F.col("n.value").alias("home_value"),
        "median_income",
        safe_ratio(F.col("n.value"), F.col("median_income")).alias("price_to_income"),
    )


def top_markets_by_growth(growth: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the k markets whose December value grew most over the prior December."""
    december = growth.where((F.month("month") == 12) & (F.col("geo_id") != codes.NATIONAL_ID)).withColumn(
        "year", F.year("month").cast("int")
    )
    ranked = top_k(december, ["year"], [F.col("growth").desc(), F.col("geo_id").asc()], k, "rank")
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "geo_id", "growth")


def home_value_drawdown(panel: DataFrame) -> DataFrame:
    """Each market's largest fall from an earlier peak: the drawdown and its months.

    A running maximum (earliest month on equal values) gives every month its best
    peak; an aggregate then picks the deepest fall, earliest trough on ties.
    """
    values = market_month_values(panel, "home_value").where(F.col("value").isNotNull())
    idx = month_index("month")
    so_far = Window.partitionBy("geo_id").orderBy(idx).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct(F.col("value").alias("v"), (-idx).alias("neg_idx"), F.col("month").alias("m"))).over(so_far)
    falls = values.withColumn("peak", peak).withColumn(
        "fall", safe_ratio(F.col("peak.v") - F.col("value"), F.col("peak.v"))
    )
    best = falls.groupBy("geo_id").agg(
        F.max_by(
            F.struct(F.col("fall"), F.col("peak.m").alias("peak_month"), F.col("month").alias("trough_month")),
            F.struct(F.col("fall"), -idx),
        ).alias("best"),
        F.count("*").alias("months"),
    )
    deepest = F.col("best.fall")
    return best.where(F.col("months") >= 2).select(
        "geo_id",
        F.greatest(deepest, F.lit(0.0)).alias("drawdown"),
        F.when(deepest > 0, F.col("best.peak_month")).alias("peak_month"),
        F.when(deepest > 0, F.col("best.trough_month")).alias("trough_month"),
    )


def rent_to_value(panel: DataFrame) -> DataFrame:
    """Gross yield per market and month: mean of 12 * rent / value over panel rows."""
    rows = panel.where(
        F.col("home_value").isNotNull() & F.col("average_rent").isNotNull() & (F.col("home_value") != 0)
    )
    return rows.groupBy("geo_id", "month").agg(
        F.avg(F.lit(12.0) * F.col("average_rent") / F.col("home_value")).alias("gross_yield"),
        F.count("*").alias("rows"),
    )


def rent_affordability(panel: DataFrame, attributes: DataFrame) -> DataFrame:
    """Share of median income a year of rent takes, at each market's newest rent month."""
    monthly = panel.where(F.col("average_rent").isNotNull()).groupBy("geo_id", "month").agg(
        F.avg("average_rent").alias("rent")
    )
    newest = monthly.groupBy("geo_id").agg(F.max_by(F.struct("month", "rent"), F.col("month")).alias("n"))
    joined = newest.join(attributes.select("geo_id", "median_income"), "geo_id", "inner")
    return joined.select(
        "geo_id",
        F.col("n.month").alias("month"),
        F.col("n.rent").alias("rent"),
        "median_income",
        safe_ratio(F.lit(12.0) * F.col("n.rent"), F.col("median_income")).alias("rent_share"),
    )


# Jobs over a feed folder.

def housing_inputs(spark: SparkSession, folder: str):
    feeds = Feeds(spark, folder)
    return (
        feeds.table("home_values"),
        feeds.table("rent_index"),
        feeds.table("region_crosswalk"),
        market_list(feeds.table("market_list")),
    )


def housing_panel_job(spark: SparkSession, folder: str, min_year: int = 2014) -> DataFrame:
    return housing_panel(*housing_inputs(spark, folder), min_year=min_year)


def metric_long_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return metric_long(feeds.table("home_values"), feeds.table("rent_index"))


def region_to_market_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return region_to_market(feeds.table("home_values"), feeds.table("rent_index"), feeds.table("region_crosswalk"))


def housing_unlisted_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return housing_unlisted_regions(
        feeds.table("home_values"), feeds.table("region_crosswalk"), feeds.table("market_list")
    )


def crosswalk_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return crosswalk_conflicts(Feeds(spark, folder).table("region_crosswalk"))


def home_value_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return home_value_growth(housing_panel_job(spark, folder))


def rent_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return rent_growth(housing_panel_job(spark, folder))


def price_to_income_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    markets = market_list(feeds.table("market_list"))
    panel = housing_panel(feeds.table("home_values"), feeds.table("rent_index"), feeds.table("region_crosswalk"), markets)
    return price_to_income(panel, market_attributes(markets, feeds.table("geo_enrichment")))


def top_markets_by_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_markets_by_growth(home_value_growth_job(spark, folder))


def home_value_drawdown_job(spark: SparkSession, folder: str) -> DataFrame:
    return home_value_drawdown(housing_panel_job(spark, folder))


def rent_to_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return rent_to_value(housing_panel_job(spark, folder))


def rent_affordability_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    markets = market_list(feeds.table("market_list"))
    panel = housing_panel(feeds.table("home_values"), feeds.table("rent_index"), feeds.table("region_crosswalk"), markets)
    return rent_affordability(panel, market_attributes(markets, feeds.table("geo_enrichment")))
