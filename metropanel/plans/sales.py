"""The sales-market tracker: typing and revision choice, the report's market-change
and national-comparison sections, and checks of the feed.

The tracker holds metro, national and sub-region (zip, city, county) rows. One metro
can be the parent of a large share of all sub-region rows, so per-parent work is
always aggregated with map-side combining and never gathered per parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.functions import codes
from metropanel.functions.display import change_percent, change_percent_legacy, percent_text
from metropanel.functions.numbers import parse_price, price_readable, round_binary, round_half_even, safe_ratio
from metropanel.functions.periods import feed_date, month_index, month_start
from metropanel.operators.picks import best_per_key, positions
from metropanel.schemas import SALES_MEASURES
from metropanel.sources.feeds import Feeds
from metropanel.sources.tables import publish_section, work_store

MARKET_TYPES = ("metro", "national")

#: What decides between revisions of one region and month: the newest, then these measures, then
#: all other delivered columns as text or number, so that the choice never depends on row order.
REVISION_ORDER = [
    "last_updated", "new_listings", "median_dom", "region_type", "region", "period_begin", "parent_metro_region",
    "parent_metro_region_metro_code", "price_text", *(c for c in SALES_MEASURES if c not in ("new_listings", "median_dom")),
]

#: The measures that the report shows.
REPORTED_MEASURES = ["median_sale_price", "median_dom", "new_listings", "price_drops", "months_of_supply"]

TYPED_COLUMNS = ["geo_id", "region_type", "geo_name", "month", "median_sale_price", *SALES_MEASURES]

# Report names of the change columns copied onto a market's newest row.
CHANGE_COLUMNS = {
    "new_listings_month_change": "new_listings_mom",
    "new_listings_year_change": "new_listings_yoy",
    "median_price_month_change": "median_sale_price_mom",
    "median_price_year_change": "median_sale_price_yoy",
    "dom_month_change": "median_dom_mom",
    "dom_year_change": "median_dom_yoy",
    "supply_month_change": "months_of_supply_mom",
    "supply_year_change": "months_of_supply_yoy",
}


def quarantine_reason():
    """First failing check of a raw row: null_id, bad_period, bad_price; null if none."""
    price = F.col("median_sale_price")
    return (
        F.when(F.col("table_id").isNull(), F.lit("null_id"))
        .when(feed_date("period_begin").isNull(), F.lit("bad_period"))
        .when(price.isNotNull() & (price != "") & ~price_readable(price), F.lit("bad_price"))
    )


def sales_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be typed, with the first reason, copied as delivered."""
    return raw.select("table_id", "period_begin", quarantine_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def typed_rows(raw: DataFrame) -> DataFrame:
    """Every typeable raw row (revisions and repeats kept) with its month and parsed price.

    Keeps the raw columns that REVISION_ORDER needs next to the typed ones.
    """
    ok = raw.where(F.col("table_id").isNotNull() & feed_date("period_begin").isNotNull())
    return ok.select(
        "table_id",
        "parent_metro_region_metro_code",
        "parent_metro_region",
        "region",
        "period_begin",
        F.col("median_sale_price").alias("price_text"),
        "last_updated",
        codes.recode(codes.id_text("table_id"), codes.SALES_ID_RECODES).alias("geo_id"),
        "region_type",
        F.coalesce("parent_metro_region", F.lit(codes.NATIONAL_NAME)).alias("geo_name"),
        month_start(feed_date("period_begin")).alias("month"),
        parse_price("median_sale_price").alias("median_sale_price"),
        *SALES_MEASURES,
    )


def market_rows(raw: DataFrame) -> DataFrame:
    """Raw rows of every region that any row calls a metro or the nation.

    Zip, city and county rows, most of the feed, are gone before revisions are chosen. A
    region goes or stays as a whole: its newest revision may carry another type than the rest.
    """
    nation = codes.recode(codes.id_text("table_id"), codes.SALES_ID_RECODES) == codes.NATIONAL_ID
    markets = raw.where(F.col("region_type").isin(*MARKET_TYPES) | nation).select("table_id").distinct()
    return raw.join(markets, "table_id", "left_semi")


def newest_revisions(typed: DataFrame) -> DataFrame:
    """One row per (table_id, month): the newest, ties by REVISION_ORDER (larger wins, nulls lowest)."""
    return best_per_key(typed, ["table_id", "month"], REVISION_ORDER)


def sales_feed_typed(raw: DataFrame) -> DataFrame:
    """The typed feed: one row per region and month, newest revision only."""
    return newest_revisions(typed_rows(raw)).select(*TYPED_COLUMNS)


def sales_revision_impact(typed: DataFrame) -> DataFrame:
    """How far each market's first published figures moved by their latest revision, per measure.

    One aggregate finds the first and the latest revision of a region and month together, so
    a month with many revisions is reduced on the map side.
    """
    rest = F.struct(*REVISION_ORDER[1:])
    values = F.struct("geo_id", "region_type", *REPORTED_MEASURES)
    ends = typed.groupBy("table_id", "month").agg(
        F.max(F.struct("last_updated", rest.alias("rest"), values.alias("of"))).alias("latest"),
        F.max(F.struct((-F.unix_micros("last_updated")).alias("age"), rest.alias("rest"), values.alias("of"))).alias("first"),
    )
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"first.of.{m}").alias("before"), F.col(f"latest.of.{m}").alias("after")) for m in REPORTED_MEASURES])
    rows = ends.where(F.col("latest.of.region_type").isin(*MARKET_TYPES)).select(F.col("latest.of.geo_id").alias("geo_id"), F.inline(pairs))
    counted = F.col("before").isNotNull() & F.col("after").isNotNull() & (F.col("before") != 0)
    change = F.when(counted & (F.col("before") != F.col("after")), F.abs(safe_ratio("after", "before") - F.lit(1.0)))
    return rows.groupBy("geo_id", "measure").agg(
        F.count_if(counted).alias("months"), F.count(change).alias("revised"), F.avg(change).alias("mean_change"), F.max(change).alias("largest_change")
    )


def sales_versions(typed: DataFrame) -> DataFrame:
    """Every published version of a region's month, with the time span in which it was the newest."""
    versions = best_per_key(typed, ["table_id", "month", "last_updated"], REVISION_ORDER[1:])
    in_time = Window.partitionBy("table_id", "month").orderBy("last_updated")
    return versions.select(
        "table_id",
        "month",
        F.row_number().over(in_time).alias("version"),
        F.col("last_updated").alias("valid_from"),
        F.lead("last_updated").over(in_time).alias("valid_to"),
        "geo_id",
        "region_type",
        *REPORTED_MEASURES,
    )


def subregion_report(current: DataFrame) -> DataFrame:
    """Each zip code, city and county against its metro in the same month, with its price rank among its like."""
    parent = F.col("parent_metro_region_metro_code")
    regions = current.where(~F.col("region_type").isin(*MARKET_TYPES) & parent.isNotNull())
    metros = _markets(current).select(
        F.col("table_id").alias("parent_metro_region_metro_code"), "month", *[F.col(c).alias(f"metro_{c}") for c in ("median_sale_price", "median_sale_price_yoy", "median_dom", "months_of_supply")]
    )
    by_price = Window.partitionBy("parent_metro_region_metro_code", "region_type", "month").orderBy(F.col("median_sale_price").desc_nulls_last())
    gap = lambda c: F.col(c) - F.col(f"metro_{c}")
    return regions.join(metros, ["parent_metro_region_metro_code", "month"], "left").select(
        F.col("table_id").alias("region_id"),
        "month",
        codes.recode(codes.id_text(parent), codes.SALES_ID_RECODES).alias("geo_id"),
        "region_type",
        "region",
        "median_sale_price",
        safe_ratio("median_sale_price", "metro_median_sale_price").alias("price_ratio"),
        gap("median_sale_price_yoy").alias("growth_gap"),
        gap("median_dom").alias("dom_gap"),
        gap("months_of_supply").alias("supply_gap"),
        F.when(F.col("median_sale_price").isNotNull(), F.rank().over(by_price)).alias("price_rank"),
    )


def _markets(current: DataFrame, types=("metro",)) -> DataFrame:
    return current.where(F.col("region_type").isin(*types))


def sales_snapshot(current: DataFrame, offsets=(0, 1, 12)) -> DataFrame:
    """Per market, the months at positions 0, 1 and 12 counting back from the newest.

    Positions follow the market's own history, so a gap shifts the twelfth back.
    """
    rows = _markets(current, MARKET_TYPES).select("geo_id", "month")
    ranked = positions(rows, ["geo_id"], [F.col("month").desc()], "position")
    return ranked.withColumn("position", F.col("position").cast("int")).where(F.col("position").isin(*offsets))


def market_changes(current: DataFrame, offsets=(0, 1, 12), types=("metro",)) -> DataFrame:
    """The report's market-change section: three months per metro, with changes on the newest."""
    ranked = positions(_markets(current, types), ["geo_id"], [F.col("month").desc()], "position").where(
        F.col("position").isin(*offsets)
    )
    newest = F.col("position") == 0
    return ranked.select(
        "geo_id",
        "geo_name",
        "month",
        "median_sale_price",
        "median_dom",
        round_half_even("new_listings", 2).alias("new_listings"),
        percent_text(round_binary(F.col("price_drops") * F.lit(100.0), 2)).alias("price_drops"),
        round_half_even("months_of_supply", 2).alias("months_of_supply"),
        F.when(newest, change_percent("price_drops_mom")).alias("price_drops_month_change"),
        F.when(newest, change_percent("price_drops_yoy")).alias("price_drops_year_change"),
        *[F.when(newest, F.col(src)).alias(dst) for dst, src in CHANGE_COLUMNS.items()],
    )


def price_drop_change_legacy(current: DataFrame) -> DataFrame:
    """The report's original price-drop change strings for each metro's newest month."""
    newest = _markets(current).groupBy("geo_id").agg(
        F.max_by(F.struct("month", "price_drops_mom", "price_drops_yoy"), F.col("month")).alias("n")
    )
    return newest.select(
        "geo_id",
        F.col("n.month").alias("month"),
        change_percent_legacy("n.price_drops_mom").alias("month_change"),
        change_percent_legacy("n.price_drops_yoy").alias("year_change"),
    )


def market_name_latest(typed_current: DataFrame) -> DataFrame:
    """One display name per sales market: its newest non-null parent region name."""
    rows = _markets(typed_current, MARKET_TYPES)
    named = F.when(F.col("parent_metro_region").isNotNull(), F.struct("month", "parent_metro_region"))
    return rows.groupBy("geo_id").agg(
        F.coalesce(F.max(named)["parent_metro_region"], F.lit(codes.NATIONAL_NAME)).alias("geo_name"),
        F.count_distinct("month").alias("months"),
    )


def national_comparison(typed_current: DataFrame) -> DataFrame:
    """Each metro month paired with the national values of the same month.

    A metro has its newest name, or none if no row names it.
    The national side has one row per month, a small dimension broadcast by size.
    """
    metros = _markets(typed_current)
    named = F.when(F.col("parent_metro_region").isNotNull(), F.struct("month", "parent_metro_region"))
    names = metros.groupBy("geo_id").agg(F.max(named)["parent_metro_region"].alias("geo_name"))
    national = typed_current.where(F.col("geo_id") == codes.NATIONAL_ID).select(
        "month",
        F.col("median_sale_price").alias("us_median_sale_price"),
        round_half_even("months_of_supply", 2).alias("us_months_of_supply"),
    )
    paired = metros.select(
        "geo_id",
        "month",
        F.col("median_sale_price").alias("market_median_sale_price"),
        round_half_even("months_of_supply", 2).alias("market_months_of_supply"),
    ).join(national, "month", "inner")
    newest_first = Window.partitionBy("geo_id").orderBy(F.col("month").desc())
    ranked = paired.withColumn("position", F.row_number().over(newest_first).cast("int"))
    return ranked.join(names, "geo_id", "left").select(
        "geo_id",
        "geo_name",
        "month",
        "position",
        "market_median_sale_price",
        "us_median_sale_price",
        "market_months_of_supply",
        "us_months_of_supply",
    )


def sale_price_ratio(comparison: DataFrame) -> DataFrame:
    """Metro price and supply relative to the nation, per month."""
    return comparison.select(
        "geo_id",
        "month",
        safe_ratio("market_median_sale_price", "us_median_sale_price").alias("price_ratio"),
        (F.col("market_months_of_supply") - F.col("us_months_of_supply")).alias("supply_gap"),
    )


def late_sales_rows(typed: DataFrame, days: int = 180) -> DataFrame:
    """Per market, rows that arrived more than ``days`` after their month ended."""
    next_month = F.add_months(F.col("month"), 1)
    # Midnight UTC of the next month's first day, whatever the session time zone.
    month_end = F.make_timestamp(
        F.year(next_month), F.month(next_month), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    late = F.col("last_updated") > month_end + F.make_interval(days=F.lit(days))
    counted = typed.groupBy("geo_id").agg(
        F.count_if(late).alias("late_rows"),
        F.count("*").alias("rows"),
        F.min(F.when(late, F.col("month"))).alias("oldest_month"),
    )
    return counted.where(F.col("late_rows") > 0)


def subregion_rows(raw: DataFrame) -> DataFrame:
    return raw.where(
        ~F.col("region_type").isin(*MARKET_TYPES) & F.col("parent_metro_region_metro_code").isNotNull()
    )


def subregion_counts(raw: DataFrame) -> DataFrame:
    """Distinct reporting sub-regions and rows per parent metro.

    Counted in two aggregation stages, first by (parent, region) and then by parent, so
    the count is exact and a parent holding a third of the feed is still spread over
    many tasks in the first stage and pre-combined in the second.
    """
    per_region = subregion_rows(raw).groupBy(
        F.col("parent_metro_region_metro_code").alias("parent_code"), "table_id"
    ).agg(F.count("*").alias("rows"))
    return per_region.groupBy("parent_code").agg(
        F.count("table_id").alias("subregions"), F.sum("rows").alias("rows")
    )


def subregion_price_spread(raw: DataFrame) -> DataFrame:
    """Per parent metro and month: how many sub-regions report, and their price spread."""
    current = newest_revisions(typed_rows(subregion_rows(raw)))
    return current.groupBy(F.col("parent_metro_region_metro_code").alias("parent_code"), "month").agg(
        F.count("*").alias("subregions"),
        F.count("median_sale_price").alias("priced"),
        F.min("median_sale_price").alias("min_price"),
        F.max("median_sale_price").alias("max_price"),
        F.avg("median_sale_price").alias("mean_price"),
    )


def sale_price_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of metro sale prices per month.

    ``percentile_approx`` keeps a bounded sketch per month, so a month of any size is
    summarised without gathering its prices; ``accuracy`` bounds the rank error to
    n / accuracy.
    """
    rows = _markets(current).where(F.col("median_sale_price").isNotNull())
    q = F.percentile_approx("median_sale_price", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("month").agg(F.count("*").alias("markets"), q.alias("q"))
    return agg.select("month", "markets", *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def sales_change_check(current: DataFrame) -> DataFrame:
    """Feed-supplied year-over-year price change against the recomputed one."""
    year_ago = Window.partitionBy("geo_id").orderBy(month_index("month")).rangeBetween(-12, -12)
    rows = current.select("geo_id", "month", "median_sale_price", "median_sale_price_yoy").withColumn(
        "prior", F.first("median_sale_price").over(year_ago)
    )
    usable = rows.where(
        F.col("median_sale_price").isNotNull()
        & F.col("median_sale_price_yoy").isNotNull()
        & F.col("prior").isNotNull()
        & (F.col("prior") != 0)
    )
    recomputed = F.col("median_sale_price") / F.col("prior") - F.lit(1.0)
    return usable.select(
        "geo_id",
        "month",
        F.col("median_sale_price_yoy").alias("reported"),
        recomputed.alias("recomputed"),
        (F.abs(recomputed - F.col("median_sale_price_yoy")) > F.lit(0.000001)).alias("mismatch"),
    )


# Jobs over a feed folder.

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).table("sales_tracker")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return newest_revisions(typed_rows(_raw(spark, folder)))


def _current_markets(spark: SparkSession, folder: str) -> DataFrame:
    return newest_revisions(typed_rows(market_rows(_raw(spark, folder))))


def sales_feed_typed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The typed feed; rows that cannot be typed are published with their reason as
    sales_quarantine."""
    raw = _raw(spark, folder)
    work_store(spark, folder).publish(sales_quarantine(raw), "sales_quarantine")
    return sales_feed_typed(raw)


def sales_revision_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_revision_impact(typed_rows(market_rows(_raw(spark, folder))))


def sales_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_versions(typed_rows(_raw(spark, folder)))


def subregion_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return subregion_report(_current(spark, folder))


def sales_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_quarantine(_raw(spark, folder))


def sales_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_snapshot(_current_markets(spark, folder))


def market_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the market-change section, partitioned by market, and return it."""
    store = work_store(spark, folder)
    publish_section(store, "market_changes", market_changes(_current_markets(spark, folder)))
    return store.read("market_changes")


def price_drop_change_legacy_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_drop_change_legacy(_current_markets(spark, folder))


def market_name_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_name_latest(_current_markets(spark, folder))


def publish_national_comparison(store, comparison: DataFrame) -> DataFrame:
    """Publish the comparison once, then its median-sales and months-of-supply sections."""
    publish_section(store, "national_comparison", comparison)
    published = store.read("national_comparison")
    keys = ["geo_id", "geo_name", "month", "position"]
    publish_section(store, "median_sales", published.select(*keys, "market_median_sale_price", "us_median_sale_price"))
    publish_section(
        store, "months_of_supply", published.select(*keys, "market_months_of_supply", "us_months_of_supply")
    )
    return published


def national_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_national_comparison(work_store(spark, folder), national_comparison(_current_markets(spark, folder)))


def sale_price_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    return sale_price_ratio(national_comparison(_current_markets(spark, folder)))


def late_sales_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_sales_rows(typed_rows(_raw(spark, folder)))


def subregion_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return subregion_counts(_raw(spark, folder))


def subregion_price_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    return subregion_price_spread(_raw(spark, folder))


def sale_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return sale_price_quantiles(_current_markets(spark, folder))


def sales_change_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_change_check(_current(spark, folder))
