"""Geography joins: feed regions to markets, and market lists.

Dimension tables (crosswalk, market list) are joined without a broadcast hint: the
planner broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join when a
crosswalk grows past it, and adaptive execution re-checks sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropanel.functions.codes import NATIONAL_ID


def crosswalk_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (geo_id, region_id) pairs of the region crosswalk, null sides dropped."""
    return (
        raw.where(F.col("Geo_ID").isNotNull() & F.col("Zillow_Id").isNotNull())
        .select(F.col("Geo_ID").alias("geo_id"), F.col("Zillow_Id").alias("region_key"))
        .distinct()
    )


def attach_geo_id(df: DataFrame, pairs: DataFrame, region_col: str = "RegionID") -> DataFrame:
    """Translate feed region ids to market ids (id text equal to the crosswalk's);
    unmapped regions drop out and a region mapped to several markets repeats."""
    keyed = df.withColumn("region_key", F.col(region_col).cast("string"))
    return keyed.join(pairs, "region_key", "inner").drop("region_key")


def restrict_to_markets(df: DataFrame, markets: DataFrame, key: str = "geo_id") -> DataFrame:
    """Keep rows whose market is listed; the row's own name is kept."""
    return df.join(markets.select(F.col("geo_id").alias(key)), key, "left_semi")


def filter_markets(df: DataFrame, geo_ids: list[str] | None, include_national: bool = False) -> DataFrame:
    """Keep the rows of chosen markets, and the nation's if asked for; None chooses all markets."""
    if geo_ids is None:
        return df
    return df.where(F.col("geo_id").isin([*geo_ids, NATIONAL_ID] if include_national else geo_ids))


def attach_market_names(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Keep rows of listed markets and take the market list's name."""
    return df.drop("geo_name").join(markets.select("geo_id", "geo_name"), "geo_id", "inner")
