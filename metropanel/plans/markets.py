"""The market list and market-level demographic attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.functions import codes
from metropanel.operators.picks import first_per_key
from metropanel.sources.feeds import Feeds

ATTRIBUTE_COLUMNS = {
    "TOTPOP_CY": "population",
    "TOTHU_CY": "housing_units",
    "OWNER_CY": "owners",
    "RENTER_CY": "renters",
    "VACANT_CY": "vacant",
    "POPGRW10CY": "population_growth",
    "UNEMPRT_CY": "unemployment_rate",
    "MEDHINC_CY": "median_income",
}


def market_list(raw: DataFrame) -> DataFrame:
    """One row per market id: decimal-text id and the name without the metro suffix.

    Exact repeats collapse; an id listed under several names takes the smallest
    cleaned name, so every job sees one name per market.
    """
    return (
        raw.where(F.col("Geo_ID").isNotNull())
        .select(
            codes.id_text("Geo_ID").alias("geo_id"),
            codes.clean_market_name("Geo_Name").alias("geo_name"),
        )
        .groupBy("geo_id")
        .agg(F.min("geo_name").alias("geo_name"))
    )


def enrichment_rows(raw: DataFrame) -> DataFrame:
    """One enrichment row per geography: exact repeats collapse, and among differing
    rows of one id the smallest OBJECTID wins."""
    return first_per_key(raw.where(F.col("StdGeographyID").isNotNull()), ["StdGeographyID"], ["OBJECTID"])


def market_attributes(markets: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Demographic variables for every listed market, plus the nation when enriched."""
    rows = enrichment_rows(enrichment)
    values = [F.col(src).alias(dst) for src, dst in ATTRIBUTE_COLUMNS.items()]
    listed = rows.join(markets, rows["StdGeographyID"] == markets["geo_id"], "inner").select(
        "geo_id", "geo_name", *values
    )
    nation = rows.where(F.col("StdGeographyID") == "102001").select(
        F.lit(codes.NATIONAL_ID).alias("geo_id"), F.lit(codes.NATIONAL_NAME).alias("geo_name"), *values
    )
    # A listed '99999' would never match an enrichment id, so the two parts are disjoint.
    return listed.where(F.col("geo_id") != codes.NATIONAL_ID).unionByName(nation)


def largest_markets(attributes: DataFrame, k: int = 20) -> DataFrame:
    """The k most populous markets (nation excluded), ranked 1..k, ties by id text.

    ``orderBy().limit()`` keeps a per-partition top-k before a single small merge.
    """
    top = (
        attributes.where((F.col("geo_id") != codes.NATIONAL_ID) & F.col("population").isNotNull())
        .orderBy(F.col("population").desc(), F.col("geo_id").asc())
        .limit(k)
    )
    # The window sees only the k rows left after the limit.
    order = Window.orderBy(F.col("population").desc(), F.col("geo_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "geo_id", "geo_name", "population")


# Jobs over a feed folder.

def market_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_list(Feeds(spark, folder).table("market_list"))


def market_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return market_attributes(market_list(feeds.table("market_list")), feeds.table("geo_enrichment"))


def largest_markets_job(spark: SparkSession, folder: str) -> DataFrame:
    return largest_markets(market_attributes_job(spark, folder))
