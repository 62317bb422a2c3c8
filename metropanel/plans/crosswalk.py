"""Building the crosswalk from feed regions to markets by place name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.operators.geo import crosswalk_pairs
from metropanel.plans.markets import market_list
from metropanel.sources.feeds import Feeds


def place(name: str) -> Column:
    """City and states of a place name: 'Oakford-Pineview, TX-LA' is oakford in tx and la.

    The last comma parts them. A name without one is all city; its single state is then null.
    Case and repeated or surrounding white space are evened out, accents are kept.
    """
    text = F.btrim(F.regexp_replace(F.lower(name), r"\s+", " "))
    city = F.btrim(F.substring_index(F.regexp_replace(text, ",[^,]*$", ""), "-", 1))
    after = F.when(F.contains(text, F.lit(",")), F.substring_index(F.btrim(F.substring_index(text, ",", -1)), " ", 1)).otherwise("")
    states = F.array_distinct(F.filter(F.split(after, "-"), lambda state: state != ""))
    return F.struct(city.alias("city"), F.when(F.size(states) > 0, states).otherwise(F.array(F.lit(None).cast("string"))).alias("states"))


def crosswalk_build(home_values: DataFrame, rent_index: DataFrame, markets: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every feed region with the markets of the same city and a common state, or one row without a market.

    ``in_crosswalk`` tells whether the delivered crosswalk has the pair too.
    """
    regions = (
        home_values.select("RegionID", "RegionName").unionByName(rent_index.select("RegionID", "RegionName"))
        .groupBy(F.col("RegionID").alias("region_id")).agg(F.min("RegionName").alias("region_name"))
    )
    by_state = lambda df, *columns: df.withColumn("place", place(columns[-1])).select(*columns, "place.city", F.explode("place.states").alias("state"))
    named, listed = by_state(regions, "region_id", "region_name").alias("r"), by_state(markets, "geo_id", "geo_name").alias("m")
    same = (F.col("r.city") == F.col("m.city")) & F.col("r.state").eqNullSafe(F.col("m.state"))
    found = named.join(listed, same).select("region_id", "geo_id", "geo_name").distinct()
    counts = found.groupBy("region_id").agg(F.count("*").alias("candidates"))
    known = crosswalk_pairs(crosswalk).select("geo_id", F.col("region_key"), F.lit(True).alias("known"))
    joined = regions.join(found, "region_id", "left").join(counts, "region_id", "left").withColumn("region_key", F.col("region_id").cast("string"))
    return joined.join(known, ["geo_id", "region_key"], "left").select(
        "region_id",
        "region_name",
        "geo_id",
        "geo_name",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("known", F.lit(False)).alias("in_crosswalk"),
    )


def crosswalk_build_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    markets = market_list(feeds.table("market_list"))
    return crosswalk_build(feeds.table("home_values"), feeds.table("rent_index"), markets, feeds.table("region_crosswalk"))
