"""Demographic profile of each metro for the market report, and its display text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.functions.display import currency_text, percent_text
from metropanel.functions.numbers import floor_places, round_half_even, safe_ratio
from metropanel.plans.markets import enrichment_rows
from metropanel.sources.feeds import Feeds

METRO_LEVEL = "US.CBSA"

#: What makes two metros comparable; population counts by its logarithm.
COMPARED = ["population", "population_growth", "unemployment_rate", "median_income", "renter_rate", "vacancy_rate"]

PERCENT_COLUMNS = ["population_growth", "unemployment_rate", "owner_rate", "renter_rate", "vacancy_rate"]


def market_multipliers(multipliers: DataFrame, geo_type: str = METRO_LEVEL) -> DataFrame:
    """One unemployment multiplier per market: the smallest non-null of its rows."""
    return (
        multipliers.where((F.col("Geo_Type") == geo_type) & F.col("Unemployment_multiplier").isNotNull())
        .groupBy(F.col("Geo_ID").alias("geo_id"))
        .agg(F.min("Unemployment_multiplier").alias("multiplier"))
    )


def occupancy_rate(part: str, total: str = "TOTHU_CY"):
    """Part of all housing units in percent, rounded half-even to 2 places; null on 0 units."""
    return round_half_even(safe_ratio(part, total) * F.lit(100.0), 2)


def demographic_profile(enrichment: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Population, housing, growth, adjusted unemployment, income and occupancy per metro."""
    metros = enrichment_rows(enrichment.where(F.col("StdGeographyLevel") == METRO_LEVEL))
    with_multiplier = metros.join(
        market_multipliers(multipliers), metros["StdGeographyID"] == F.col("geo_id"), "left"
    )
    adjusted = floor_places(F.col("UNEMPRT_CY") * F.col("multiplier"), 1)
    return with_multiplier.select(
        F.col("StdGeographyID").alias("geo_id"),
        F.col("StdGeographyName").alias("geo_name"),
        F.col("TOTPOP_CY").alias("population"),
        F.col("TOTHU_CY").alias("housing_units"),
        F.col("POPGRW10CY").alias("population_growth"),
        adjusted.alias("unemployment_rate"),
        F.col("MEDHINC_CY").alias("median_income"),
        occupancy_rate("OWNER_CY").alias("owner_rate"),
        occupancy_rate("RENTER_CY").alias("renter_rate"),
        occupancy_rate("VACANT_CY").alias("vacancy_rate"),
    )


def demographic_display(profile: DataFrame) -> DataFrame:
    """The profile as report text: percent strings, '$' income, plain counts."""
    return profile.select(
        "geo_id",
        "geo_name",
        F.col("population").cast("string").alias("population"),
        F.col("housing_units").cast("string").alias("housing_units"),
        *[percent_text(c).alias(c) for c in PERCENT_COLUMNS[:2]],
        currency_text("median_income").alias("median_income"),
        *[percent_text(c).alias(c) for c in PERCENT_COLUMNS[2:]],
    )


def comparable_markets(profile: DataFrame, k: int = 5, block_rows: int = 500) -> DataFrame:
    """Each metro's ``k`` nearest others over six standardised measures, ties by id.

    Every metro is compared with all others, block by block: a block of profiles is one row,
    which gives each metro its ``k`` nearest of that block, so that no table of all pairs arises.
    """
    measures = {name: F.col(name).cast("double") for name in COMPARED} | {"population": F.ln(F.col("population").cast("double"))}
    metros = profile.where(F.col("population") > 0).dropna(subset=COMPARED).select("geo_id", "geo_name", *[x.alias(c) for c, x in measures.items()])
    scale = metros.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("spread"), (F.min(c) == F.max(c)).alias("constant")).alias(f"{c}_scale") for c in COMPARED])
    scaled = [
        F.when(F.col(f"{c}_scale.constant"), F.lit(0.0)).otherwise((F.col(c) - F.col(f"{c}_scale.mean")) / F.col(f"{c}_scale.spread")) for c in COMPARED
    ]
    # The scale is a single row.
    points = metros.join(F.broadcast(scale)).select("geo_id", "geo_name", F.array(*scaled).alias("at"))
    blocks = points.groupBy(F.floor(F.pmod(F.xxhash64("geo_id"), F.lit(1_000_000)) / F.greatest(F.lit(1), F.lit(1_000_000 * block_rows) / F.lit(points.count() + 1))).alias("block"))
    peers = blocks.agg(F.collect_list(F.struct("geo_id", "geo_name", "at")).alias("peers")).select("peers")

    def away(peer):
        squares = F.zip_with(F.col("at"), peer["at"], lambda x, y: (x - y) * (x - y))
        return F.struct(F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance"), peer["geo_id"].alias("peer_id"), peer["geo_name"].alias("peer_name"))

    others = F.filter("peers", lambda peer: peer["geo_id"] != F.col("geo_id"))
    nearest = points.join(peers).select("geo_id", F.inline(F.slice(F.array_sort(F.transform(others, away)), 1, k)))
    rank = F.row_number().over(Window.partitionBy("geo_id").orderBy("distance", "peer_id"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= k).select("geo_id", "rank", "peer_id", "peer_name", "distance")


def demographic_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return demographic_profile(feeds.table("geo_enrichment"), feeds.table("unemployment_multiplier"))


def demographic_display_job(spark: SparkSession, folder: str) -> DataFrame:
    return demographic_display(demographic_profile_job(spark, folder))


def comparable_markets_job(spark: SparkSession, folder: str) -> DataFrame:
    return comparable_markets(demographic_profile_job(spark, folder))
