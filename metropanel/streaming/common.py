"""Shared pieces of the incremental loaders: file-stream sources, their homes and batch names."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metropanel.functions.periods import month_part
from metropanel.session import work_dir


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the parquet files of one feed as they land in ``folder``.

    ``<name>*.parquet`` may be files or folders of part files. They are read in arrival order
    with the feed's declared schema; without a limit, a micro-batch takes all that has landed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def stream_home(spark: SparkSession, job: str, source: str, home: str | None = None) -> str:
    """Folder holding a loader's checkpoint and output, one per job and source folder.

    Keyed by the source so that a loader pointed at another feed folder starts afresh
    instead of mixing two sources in one table.
    """
    base = home or f"{work_dir(spark)}/streams"
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{job}-{digest}"


def start_batches(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, str, bool], None], trigger: dict | None = None) -> StreamingQuery:
    """Call ``apply`` with each micro-batch, its name, and whether it is the stream's first.

    The name holds the id of the checkpoint, as numbers start again with a new one. A batch
    that is replayed after a stop has the same name again.
    """

    def run(batch: DataFrame, number: int) -> None:
        query = batch.sparkSession.read.json(f"{checkpoint}/metadata").first().id
        apply(batch, f"{query}/{number}", number == 0)

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def wait(query: StreamingQuery) -> None:
    """Wait until all that has landed is applied; raise what stopped the query."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def parts_of(df: DataFrame) -> list[str]:
    """The months that ``df`` has rows of; the calendar bounds their number."""
    return [row.part for row in df.select(month_part().alias("part")).distinct().collect()]
