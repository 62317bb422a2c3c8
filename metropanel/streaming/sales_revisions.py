"""Incremental sales table: the newest revision of every (region, month).

Each micro-batch is typed, reduced to its newest revision per key, and merged into the
stored table with the same newest-wins rule. That rule is idempotent and ignores arrival
order, so any split of the feed into batches, late revisions and exact repeats all end in the
same table. A batch reads back and rewrites only the months it carries. Untypable rows are
kept beside the table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel import schemas
from metropanel.functions.periods import month_part
from metropanel.plans.sales import newest_revisions, sales_quarantine, typed_rows
from metropanel.sources.tables import Tables
from metropanel.streaming.common import parts_of, start_batches, stream_home, table_stream, wait

OUTPUT_COLUMNS = [
    "geo_id", "region_type", "geo_name", "month", "median_sale_price",
    "median_dom", "new_listings", "price_drops", "months_of_supply",
]

TABLE, QUARANTINE = "sales_current", "sales_quarantine"


def apply_sales_batch(store: Tables, batch: DataFrame, name: str, first: bool) -> None:
    """Merge one micro-batch into the stored table, month by month.

    The quarantine has a part for each batch, so a replayed one replaces its own rows.
    """
    if store.has_batch(TABLE, name):
        return
    bad, own = sales_quarantine(batch), F.lit(name.replace("/", "-"))
    if first:
        store.publish(bad, QUARANTINE, own)
    else:
        store.replace_parts(bad, QUARANTINE, own)
    incoming = newest_revisions(typed_rows(batch)).persist()
    try:
        if not store.version(TABLE):
            store.publish(incoming, TABLE, month_part(), batch=name)
        elif months := parts_of(incoming):
            merged = newest_revisions(store.read(TABLE, months).unionByName(incoming))
            store.replace_parts(merged, TABLE, month_part(), batch=name)
    finally:
        incoming.unpersist()


def read_sales_current(spark: SparkSession, home: str) -> DataFrame:
    return Tables(spark, home).read(TABLE).select(*OUTPUT_COLUMNS)


def read_sales_quarantine(spark: SparkSession, home: str) -> DataFrame:
    return Tables(spark, home).read(QUARANTINE)


def start_sales_revisions(spark: SparkSession, folder: str, home: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    stream = table_stream(spark, folder, "sales_tracker", schemas.SALES_TRACKER, max_files_per_trigger)
    store = Tables(spark, home)
    return start_batches(stream, f"{home}/checkpoint", lambda *batch: apply_sales_batch(store, *batch), trigger)


def sales_revisions_stream_job(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Bring the maintained newest-revision table up to date and return it."""
    home = home or stream_home(spark, "sales_revisions", folder)
    wait(start_sales_revisions(spark, folder, home))
    return read_sales_current(spark, home)
