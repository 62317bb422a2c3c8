"""Readers for the raw feeds, each with a declared schema.

A feed folder holds one table per feed (``<folder>/<name>.parquet`` by default).
Wide monthly files keep their month columns from the header; a column that is
neither a declared id column nor a month name is rejected, so a renamed or
misplaced column fails loudly instead of becoming a bogus month.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from metropanel import schemas

# Month column names of the two wide files: month end (home values) or month (rents).
MONTH_COLUMN_PATTERNS = {
    "home_values": re.compile(r"^m(\d{4})_(\d{2})_(\d{2})$"),
    "rent_index": re.compile(r"^m(\d{4})_(\d{2})$"),
}


class FeedError(ValueError):
    """A feed does not have the layout the jobs expect."""


class Feeds:
    """Typed access to the feed tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.file_format = file_format

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"

    def table(self, name: str) -> DataFrame:
        if name in schemas.WIDE_TABLES:
            return self.wide(name)
        schema = schemas.RAW_TABLES[name]
        return self.spark.read.format(self.file_format).schema(schema).load(self.path(name))

    def wide(self, name: str) -> DataFrame:
        """Read a wide monthly file; its month columns come from the header."""
        header = self.spark.read.format(self.file_format).load(self.path(name)).schema
        schema = wide_schema(header, MONTH_COLUMN_PATTERNS[name])
        return self.spark.read.format(self.file_format).schema(schema).load(self.path(name))

    def month_columns(self, name: str) -> list[str]:
        return [f.name for f in self.wide(name).schema.fields if f.name not in _ID_NAMES]


_ID_NAMES = {f.name for f in schemas.WIDE_ID_COLUMNS.fields}


def wide_schema(header: T.StructType, month_pattern: re.Pattern) -> T.StructType:
    """Declared schema for a wide file: the id columns present, then doubles per month."""
    fields = []
    for field in header.fields:
        if field.name in _ID_NAMES:
            fields.append(schemas.WIDE_ID_COLUMNS[field.name])
        elif valid_month_name(field.name, month_pattern):
            fields.append(T.StructField(field.name, T.DoubleType(), True))
        else:
            raise FeedError(f"column {field.name!r} is neither an id column nor a month")
    missing = {"RegionID", "RegionName"} - {f.name for f in fields}
    if missing:
        raise FeedError(f"wide file lacks id columns {sorted(missing)}")
    return T.StructType(fields)


def valid_month_name(name: str, month_pattern: re.Pattern) -> bool:
    match = month_pattern.match(name)
    if not match:
        return False
    month = int(match.group(2))
    if not 1 <= month <= 12:
        return False
    if match.lastindex == 3:
        return 1 <= int(match.group(3)) <= 31
    return True
