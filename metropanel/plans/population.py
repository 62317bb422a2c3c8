"""Population history from the demographic enrichment, and its growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.functions import codes
from metropanel.functions.numbers import safe_ratio
from metropanel.plans.markets import enrichment_rows
from metropanel.sources.feeds import Feeds
from metropanel.sources.tables import work_store

# Enrichment variable holding each year's population (the last is the current year).
POPULATION_VARIABLES = {2010 + k: f"TSPOP{10 + k}_CY" for k in range(10)} | {2020: "TOTPOP_CY"}


def population_history(enrichment: DataFrame) -> DataFrame:
    """The population table: one row per enriched geography and year 2010 to 2020.

    The bookkeeping columns of the enrichment are dropped; the nation's geography id
    becomes the national market id.
    """
    rows = enrichment_rows(enrichment).select(
        codes.recode("StdGeographyID", codes.ENRICHMENT_ID_RECODES).alias("geo_id"),
        F.col("StdGeographyName").alias("geo_name"),
        *[F.col(var).cast("bigint").alias(str(year)) for year, var in POPULATION_VARIABLES.items()],
    )
    years = [str(y) for y in POPULATION_VARIABLES]
    long = rows.unpivot(["geo_id", "geo_name"], years, "year_text", "population")
    return long.select("geo_id", "geo_name", F.col("year_text").cast("int").alias("year"), "population")


def population_growth(history: DataFrame, years: tuple[int, int] = (2011, 2020)) -> DataFrame:
    """Year-over-year population growth and change per market."""
    prior_year = Window.partitionBy("geo_id").orderBy("year").rangeBetween(-1, -1)
    with_prior = history.withColumn("prior", F.first("population").over(prior_year))
    return with_prior.where(F.col("year").between(*years)).select(
        "geo_id",
        "year",
        (safe_ratio("population", "prior") - F.lit(1.0)).alias("growth"),
        (F.col("population") - F.col("prior")).alias("change"),
    )


def population_job(spark: SparkSession, folder: str) -> DataFrame:
    return population_history(Feeds(spark, folder).table("geo_enrichment"))


def population_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the population table in the work store and return it."""
    store = work_store(spark, folder)
    store.publish(population_job(spark, folder), "population")
    return store.read("population")


def population_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return population_growth(population_job(spark, folder))
