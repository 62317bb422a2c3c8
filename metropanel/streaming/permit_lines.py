"""Incremental permit loader: survey lines are loaded as they land, file by file.

A file's lines may be split over several micro-batches; its two header lines arrive no later
than its data lines. The loader keeps the first two non-blank lines seen of every file as a
table (two rows a file), so a data line is parsed with its file's header even when that came
in an earlier batch. Permit rows are added to the building_permits table that the monthly
panel reads, month by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel import schemas
from metropanel.operators.survey import clean_lines, first_two_lines, headers_from, split_data_lines
from metropanel.functions.periods import month_part
from metropanel.plans.permits import MONTHLY_YEARS, monthly_files, permit_rows_from
from metropanel.schemas import PERMIT_COUNTS
from metropanel.sources.tables import Tables, work_store
from metropanel.streaming.common import parts_of, start_batches, stream_home, table_stream, wait

TABLE, HEADERS = "building_permits", "permit_headers"
HEADER_LINES = "file_name string, line_no bigint, text string"


def header_state(known: DataFrame, batch_text: DataFrame) -> DataFrame:
    """First two non-blank lines per file over the known header lines and a new batch."""
    pairs = first_two_lines(known.unionByName(batch_text.select("file_name", "line_no", "text")))
    top = pairs.select("file_name", "top.line_no", "top.text")
    bottom = pairs.where(F.col("bottom").isNotNull()).select("file_name", "bottom.line_no", "bottom.text")
    return top.unionByName(bottom)


def apply_permit_batch(store: Tables, batch: DataFrame, name: str, first: bool, years=MONTHLY_YEARS) -> None:
    """Add the permit rows of one micro-batch to the table; a stream's first batch starts it anew.

    A replayed batch finds its name in the table's log and changes nothing.
    """
    if store.has_batch(TABLE, name):
        return
    spark = batch.sparkSession
    cleaned = clean_lines(batch.where(F.col("file_name").isin(monthly_files(*years)))).where(~F.col("blank")).persist()
    try:
        if not store.has_batch(HEADERS, name):
            known = spark.createDataFrame([], HEADER_LINES) if first else store.read(HEADERS)
            store.publish(header_state(known, cleaned), HEADERS, batch=name)
        headers = headers_from(first_two_lines(store.read(HEADERS)))
        rows = permit_rows_from(split_data_lines(cleaned, headers)).select("geo_id", "geo_name", "month", *PERMIT_COUNTS)
        if first:
            store.publish(rows, TABLE, month_part(), batch=name)
        elif months := parts_of(rows):
            store.replace_parts(store.read(TABLE, months).unionByName(rows), TABLE, month_part(), batch=name)
    finally:
        cleaned.unpersist()


def start_permit_lines(
    spark: SparkSession, folder: str, home: str, store: Tables, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    stream = table_stream(spark, folder, "permit_lines", schemas.PERMIT_LINES, max_files_per_trigger)
    return start_batches(stream, f"{home}/checkpoint", lambda *batch: apply_permit_batch(store, *batch), trigger)


def permit_lines_stream_job(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Bring the building_permits table of the work store up to date with ``folder`` and return it."""
    store = work_store(spark, folder)
    wait(start_permit_lines(spark, folder, home or stream_home(spark, "permit_lines", folder), store))
    return store.read(TABLE)
