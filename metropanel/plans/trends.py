"""The monthly market panel (market_trends), its market lookup and coverage audit,
and the summaries that read the panel.

``publish_monthly_panel`` is the production flow: it loads building permits into
the building_permits table, builds the panel from that table and publishes
market_trends, population, market_lookup and the coverage audit, each replaced
whole through :class:`Tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.functions.numbers import safe_ratio
from metropanel.functions.periods import month_index, month_part
from metropanel.operators.merge import replace_keys
from metropanel.plans.housing import housing_panel
from metropanel.plans.labor import unemployment_panel
from metropanel.plans.markets import market_list
from metropanel.plans.permits import building_permits, load_building_permits
from metropanel.plans.population import population_history
from metropanel.schemas import PERMIT_COUNTS
from metropanel.sources.feeds import Feeds
from metropanel.sources.tables import Tables, work_store

PANEL_MEASURES = ["home_value", "average_rent", "unemployment_rate", "permit_1unit"]


def market_trends(housing: DataFrame, unemployment: DataFrame, permits: DataFrame) -> DataFrame:
    """Housing rows with the unemployment rate of the same market and month (both
    required), then the permit counts of that market-month where there are any.

    Both joins use the key (geo_id, month), so the second reuses the first one's
    partitioning instead of shuffling the joined rows again.
    """
    keys = ["geo_id", "month"]
    with_rate = housing.join(unemployment.select(*keys, "unemployment_rate"), keys, "inner")
    with_permits = with_rate.join(permits.select(*keys, *PERMIT_COUNTS), keys, "left")
    return with_permits.select(
        "geo_id", "geo_name", "month", "home_value", "average_rent", "unemployment_rate", *PERMIT_COUNTS
    )


def market_lookup(trends: DataFrame) -> DataFrame:
    """Distinct (geo_id, geo_name) pairs of the panel."""
    return trends.select("geo_id", "geo_name").distinct()


def _sides(panel_ids: DataFrame, population_ids: DataFrame) -> DataFrame:
    tagged = panel_ids.select("geo_id", F.lit(True).alias("in_panel"), F.lit(False).alias("in_population")).unionByName(
        population_ids.select("geo_id", F.lit(False).alias("in_panel"), F.lit(True).alias("in_population"))
    )
    return tagged.where(F.col("geo_id").isNotNull()).groupBy("geo_id").agg(
        F.max("in_panel").alias("in_panel"), F.max("in_population").alias("in_population")
    )


def coverage_audit(trends: DataFrame, population: DataFrame) -> DataFrame:
    """One row comparing the panel's markets with the population table's."""
    sides = _sides(trends.select("geo_id"), population.select("geo_id"))
    counts = sides.agg(
        F.count_if("in_panel").alias("panel_markets"),
        F.count_if("in_population").alias("population_markets"),
        F.count_if(F.col("in_panel") & F.col("in_population")).alias("common"),
    )
    return counts.withColumn(
        "mismatch",
        (F.col("common") != F.col("panel_markets")) | (F.col("common") != F.col("population_markets")),
    )


def unmatched_markets(trends: DataFrame, population: DataFrame) -> DataFrame:
    """Markets on one side only, with the smallest name each has on its own side."""
    panel = trends.groupBy("geo_id").agg(F.min("geo_name").alias("panel_name"), F.lit(True).alias("in_panel"))
    pop = population.groupBy("geo_id").agg(
        F.min("geo_name").alias("population_name"), F.lit(True).alias("in_population")
    )
    joined = panel.join(pop, "geo_id", "full_outer").where(
        F.col("in_panel").isNull() != F.col("in_population").isNull()
    )
    return joined.select(
        F.when(F.col("in_population").isNull(), F.lit("panel_only")).otherwise(F.lit("population_only")).alias("side"),
        "geo_id",
        F.when(F.col("in_population").isNull(), F.col("panel_name")).otherwise(F.col("population_name")).alias("geo_name"),
    )


def market_trends_by_year(trends: DataFrame) -> DataFrame:
    """The panel summarised per market and calendar year."""
    any_permit = F.coalesce(*[F.col(c) for c in PERMIT_COUNTS]).isNotNull()
    row_permits = F.when(any_permit, sum(F.coalesce(F.col(c), F.lit(0)) for c in PERMIT_COUNTS))
    return trends.groupBy("geo_id", F.year("month").cast("int").alias("year")).agg(
        F.count_distinct("month").alias("months"),
        F.avg("home_value").alias("avg_home_value"),
        F.avg("average_rent").alias("avg_rent"),
        F.avg("unemployment_rate").alias("avg_unemployment"),
        F.sum(row_permits).cast("bigint").alias("permits"),
    )


def panel_gaps(trends: DataFrame) -> DataFrame:
    """Months missing inside each market's span of each measure."""
    long = trends.select(
        "geo_id", "month", *[F.col(m).cast("double").alias(m) for m in PANEL_MEASURES]
    ).unpivot(["geo_id", "month"], PANEL_MEASURES, "measure", "value")
    spans = long.where(F.col("value").isNotNull()).groupBy("geo_id", "measure").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").alias("present"),
    )
    span_months = (
        (F.year("last_month") - F.year("first_month")) * 12 + F.month("last_month") - F.month("first_month") + 1
    )
    return spans.withColumn("gaps", (span_months - F.col("present")).cast("bigint"))


def market_snapshot(trends: DataFrame) -> DataFrame:
    """Each market's newest panel month: mean home value, rent and unemployment of that
    month, home value against twelve months earlier, and units permitted in the twelve
    months ending there (nulls skipped, null when none)."""
    any_permit = F.coalesce(*[F.col(c) for c in PERMIT_COUNTS]).isNotNull()
    row_permits = F.when(any_permit, sum(F.coalesce(F.col(c), F.lit(0)) for c in PERMIT_COUNTS))
    monthly = trends.groupBy("geo_id", "month").agg(
        F.avg("home_value").alias("home_value"),
        F.avg("average_rent").alias("average_rent"),
        F.avg("unemployment_rate").alias("unemployment_rate"),
        F.sum(row_permits).alias("permits"),
    )
    by_month = Window.partitionBy("geo_id").orderBy(month_index("month"))
    with_history = monthly.select(
        "*",
        F.first("home_value").over(by_month.rangeBetween(-12, -12)).alias("year_ago"),
        F.sum("permits").over(by_month.rangeBetween(-11, 0)).alias("permits_12m"),
    )
    newest = with_history.groupBy("geo_id").agg(F.max_by(F.struct(*with_history.columns), F.col("month")).alias("n"))
    return newest.select(
        "geo_id",
        F.col("n.month").alias("month"),
        F.col("n.home_value").alias("home_value"),
        F.col("n.average_rent").alias("average_rent"),
        F.col("n.unemployment_rate").alias("unemployment_rate"),
        (safe_ratio("n.home_value", "n.year_ago") - F.lit(1.0)).alias("home_value_yoy"),
        F.col("n.permits_12m").cast("bigint").alias("permits_12m"),
    )


# Jobs over a feed folder.

def panel_inputs(spark: SparkSession, folder: str):
    feeds = Feeds(spark, folder)
    markets = market_list(feeds.table("market_list"))
    housing = housing_panel(
        feeds.table("home_values"), feeds.table("rent_index"), feeds.table("region_crosswalk"), markets
    )
    unemployment = unemployment_panel(feeds.table("labor_metro"), feeds.table("labor_national"), markets)
    return feeds, housing, unemployment


def publish_monthly_panel(spark: SparkSession, folder: str, store: Tables) -> None:
    """Load permits and population, then build and publish the panel, lookup and audit.

    Every table is replaced whole; the panel reads permits from the published
    building_permits table, never from a table this run is writing.
    """
    feeds, housing, unemployment = panel_inputs(spark, folder)
    load_building_permits(spark, folder, store)
    store.publish(population_history(feeds.table("geo_enrichment")), "population")
    trends = market_trends(housing, unemployment, store.read("building_permits"))
    store.publish(trends, "market_trends")
    published = store.read("market_trends")
    population = store.read("population")
    store.publish(market_lookup(published), "market_lookup")
    store.publish(coverage_audit(published, population), "market_coverage_audit")
    unmatched = unmatched_markets(published, population)
    store.publish(
        unmatched.where(F.col("side") == "panel_only").select("geo_id"), "panel_markets_without_population"
    )
    store.publish(
        unmatched.where(F.col("side") == "population_only").select("geo_id"), "population_markets_without_panel"
    )


def upsert_table(store: Tables, name: str, batch: DataFrame, keys: list[str], batch_name: str, period: str = "month") -> None:
    """Merge a batch into a table that is published by ``period``, which is one of the keys.

    Only the months the batch carries are read back and rewritten, and readers see all of them
    change at once. The batch is stored first, so it is computed once. A batch whose name was
    applied before changes nothing.
    """
    if store.has_batch(name, batch_name):
        return
    part = month_part(period)
    store.publish(batch, f"{name}_batch")
    batch = store.read(f"{name}_batch")
    months = [row.part for row in batch.select(part.alias("part")).distinct().collect()]
    store.replace_parts(replace_keys(store.read(name, months), batch, keys), name, part, batch_name)


def market_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the panel flow into the session's work folder and return market_trends."""
    store = work_store(spark, folder)
    publish_monthly_panel(spark, folder, store)
    return store.read("market_trends")


def market_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    store = work_store(spark, folder)
    publish_monthly_panel(spark, folder, store)
    return store.read("market_lookup")


def panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """The panel as a plan, without publishing (for the summaries)."""
    feeds, housing, unemployment = panel_inputs(spark, folder)
    return market_trends(housing, unemployment, building_permits(feeds.table("permit_lines")))


def market_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_snapshot(panel_job(spark, folder))


def market_trends_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_trends_by_year(panel_job(spark, folder))


def panel_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return panel_gaps(panel_job(spark, folder))


def unmatched_markets_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return unmatched_markets(panel_job(spark, folder), population_history(feeds.table("geo_enrichment")))
