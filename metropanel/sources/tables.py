"""Published tables: Spark writes each version to a new folder, and a small log names the newest.

A table lives under ``<root>/<name>/``. Its log is a Parquet table with one row for each
folder written. A row is added only after its folder is complete, so a publish that stops
half-way leaves the previous table in place, and a table can be rebuilt from itself. One
writer at a time is expected for each table.
"""

from __future__ import annotations

import hashlib
import json
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropanel.session import work_dir

LOG = "version bigint, part string, folder string, columns string, batch string"

#: Folders of a split table are named by this column, a copy of the one that splits it. The
#: copy keeps values that a folder's name can't tell apart, such as null and an empty text.
PART = "part"

#: Folders that the markets of a report section are dealt to. A folder for each market would
#: take a small file for each, so that writing would grow with the number of markets, not of rows.
SECTION_PARTS = 32


class Tables:
    """The published tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self, name: str) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/{name}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def _newest(self, name: str) -> list[Row]:
        """The newest whole version, then the parts that were replaced after it."""
        rows = self._log(name).groupBy("part").agg(F.max(F.struct("version", "folder", "columns")).alias("of")).select("part", "of.*").collect()
        whole = [row for row in rows if row.part is None]
        return whole + [row for row in rows if row.part is not None and row.version > whole[0].version] if whole else []

    def version(self, name: str) -> int:
        """How often the table was published; 0 if never."""
        return max((row.version for row in self._newest(name)), default=0)

    def has_batch(self, name: str, batch: str) -> bool:
        return not self._log(name).where(F.col("batch") == batch).isEmpty()

    def _write(self, df: DataFrame, name: str, part: Column | None, parts: bool, batch: str | None, order: tuple[str, ...] = ()) -> None:
        version = self.version(name) + 1
        folder = f"{self.root}/{name}/{version:08d}-{uuid4().hex}"
        writer = df.write
        if part is not None:
            writer = df.withColumn(PART, part.cast("string")).hint("rebalance", PART).sortWithinPartitions(PART, *order).write.partitionBy(PART)
        writer.option("maxRecordsPerFile", 5_000_000).parquet(folder)
        written: list[str | None] = [None]
        if parts:
            written = [row[PART] for row in self._load(folder, df.schema).select(PART).distinct().collect()]
        rows = [(version, value, folder, df.schema.json(), batch) for value in written]
        self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}/log")

    def _load(self, folder: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField(PART, T.StringType())])).parquet(folder)

    def publish(self, df: DataFrame, name: str, part: Column | None = None, batch: str | None = None, order: tuple[str, ...] = ()) -> None:
        """Replace the whole table by ``df``, split into a folder for each value of ``part`` if there is one.

        The files of a split table are sorted by the columns ``order``.
        """
        self._write(df, name, part, False, batch, order)

    def replace_parts(self, df: DataFrame, name: str, part: Column, batch: str | None = None) -> None:
        """Replace only the parts that ``df`` has rows of; ``part`` is never null.

        The table must have been published whole with the same ``part``.
        """
        self._write(df, name, part, True, batch)

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The current table, or only some parts of it, with the columns it was published with."""
        newest = self._newest(name)
        if not newest:
            raise FileNotFoundError(f"table {name} has not been published under {self.root}")
        schema = T.StructType.fromJson(json.loads(newest[0].columns))
        whole, later = self._load(newest[0].folder, schema), newest[1:]
        if later:
            whole = whole.where(~F.col(PART).isin([row.part for row in later]))
        for folder in sorted({row.folder for row in later}):
            whole = whole.unionByName(self._load(folder, schema).where(F.col(PART).isin([row.part for row in later if row.folder == folder])))
        if parts is not None:
            whole = whole.where(F.col(PART).isin(parts))
        return whole.select(*schema.fieldNames())

    def ensure(self, tables: dict[str, T.StructType]) -> None:
        """Create every declared table that was never published, without rows; others stay."""
        for name, schema in tables.items():
            if not self.version(name):
                self.publish(self.spark.createDataFrame([], schema), name)


def work_store(spark: SparkSession, source: str) -> Tables:
    """The tables of the jobs over one feed folder, inside the session's work folder."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return Tables(spark, f"{work_dir(spark)}/tables-{digest}")


def publish_section(store: Tables, name: str, df: DataFrame) -> None:
    """Write a report section as a table split by market.

    All rows of a market are in one of SECTION_PARTS folders. Its files are sorted by market,
    so that a filter on ``geo_id`` skips the blocks of the others.
    """
    store.publish(df, name, F.pmod(F.xxhash64("geo_id"), F.lit(SECTION_PARTS)), order=("geo_id",))
