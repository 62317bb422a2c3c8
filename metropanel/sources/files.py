"""Connectors for feeds landed as raw files, producing the same tables the jobs read.

- wide metric CSVs (home values, rents) whose month columns are headed YYYY-MM-DD or YYYY-MM;
- tab-separated labor-force series text with a header line;
- the national rate CSV export with its text preamble;
- permit survey text files, one table row per line;
- a listing of which survey files landed.

Each reader keeps to Spark's own scans; nothing is read on the driver.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropanel import schemas
from metropanel.functions.text import strip

# Which metric a wide file holds, by a case-sensitive marker in its file name.
METRIC_FILE_RULES = {"zhvi": "home_values", "ZORI": "rent_index"}

_HEADER_MONTH = re.compile(r"^(\d{4})-(\d{2})(?:-(\d{2}))?$")


def _text_columns(spark: SparkSession, path: str, separator: str = ",", quote: str = '"') -> DataFrame:
    """A headered file with all cells as text and the header's names without padding."""
    raw = spark.read.csv(path, sep=separator, quote=quote, escape=quote, header=True, inferSchema=False)
    return raw.toDF(*[name.strip() for name in raw.columns])


def _pick_columns(raw: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headered CSV with columns picked by name and cast to the declared types.

    Everything is read as text first, so a column order change in the file cannot shift
    values into the wrong column; unreadable cells become null. A missing column is an error.
    """
    return _pick_columns(_text_columns(spark, path), path, schema)


def _month_name(header: str, with_day: bool) -> str | None:
    match = _HEADER_MONTH.match(header)
    if not match:
        return None
    year, month, day = match.groups()
    if with_day and day:
        return f"m{year}_{month}_{day}"
    if not with_day and not day:
        return f"m{year}_{month}"
    return None


def read_metric_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A wide metric CSV as the wide feed table: ids typed, month columns renamed to
    mYYYY_MM_DD (home values) or mYYYY_MM (rents) and read as doubles."""
    raw = _text_columns(spark, path)
    missing = [name for name in schemas.WIDE_ID_COLUMNS.fieldNames() if name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    with_day = table == "home_values"
    cols = []
    for name in raw.columns:
        if name in schemas.WIDE_ID_COLUMNS.fieldNames():
            cols.append(F.col(f"`{name}`").try_cast(schemas.WIDE_ID_COLUMNS[name].dataType).alias(name))
            continue
        month = _month_name(name, with_day)
        if month is None:
            raise ValueError(f"{path}: column {name!r} is neither an id column nor a month")
        cols.append(F.col(f"`{name}`").try_cast("double").alias(month))
    return raw.select(*cols)


def read_metric_files(spark: SparkSession, paths: list[str], rules: dict[str, str] = METRIC_FILE_RULES) -> dict[str, DataFrame]:
    """Wide metric files by feed table, chosen by the markers in their names.

    Only names containing 'Metro_' count. Each file is read by its own header. Several files of
    one metric, such as one for each year, give one row per region with the months of all of
    them; where two have the same cell, the larger value counts.
    """
    chosen: dict[str, list[str]] = {}
    for path in paths:
        name = path.rsplit("/", 1)[-1]
        if "Metro_" not in name:
            continue
        for marker, table in rules.items():
            if marker in name:
                chosen.setdefault(table, []).append(path)
                break
    return {table: _one_row_per_region([read_metric_csv(spark, file, table) for file in files]) for table, files in chosen.items()}


def _one_row_per_region(frames: list[DataFrame]) -> DataFrame:
    if len(frames) == 1:
        return frames[0]
    ids = schemas.WIDE_ID_COLUMNS.fieldNames()
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    months = sorted(c for c in stacked.columns if c not in ids)
    return stacked.groupBy("RegionID").agg(*[F.max(c).alias(c) for c in [*ids[1:], *months]])


def read_labor_series(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated labor series as the labor_metro table: all text, with its padding.

    Columns are picked by the header's names. A short line gets nulls for the fields it lacks.
    """
    return _pick_columns(_text_columns(spark, path, "\t", quote=""), path, schemas.LABOR_METRO)


def read_national_series(spark: SparkSession, path: str) -> DataFrame:
    """The national rate export as (observation_date, UNRATE).

    A preamble of any length may stand above the header, which is the line that names both
    columns; data lines have an ISO date in theirs. Without such a header it is an error.
    """
    lines, parts = spark.read.text(path), F.transform(F.split("value", ","), strip)
    names = schemas.LABOR_NATIONAL.fieldNames()
    header = lines.select(parts.alias("names")).where(" AND ".join(f"array_contains(names, '{name}')" for name in names)).first()
    if header is None:
        raise ValueError(f"{path} has no header with the columns {names}")
    date, rate = (F.get(parts, header.names.index(name)) for name in names)
    return lines.where(date.rlike(r"^\d{4}-\d{2}-\d{2}$")).select(date.alias(names[0]), rate.try_cast("double").alias(names[1]))


def read_permit_files(spark: SparkSession, path: str) -> DataFrame:
    """Permit survey text files as the permit_lines table: one row per line, numbered
    in file order. A survey file covers one period, so each is read as one value.

    Files may also lie in folders named file_name=<name>, as Spark writes them."""
    text = spark.read.text(path, wholetext=True)
    text = text.select((F.col("file_name") if "file_name" in text.columns else F.col("_metadata.file_name")).alias("file_name"), "value")
    parts = F.split(F.col("value"), "\n")
    # A file ending in a newline has no line after it.
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return text.select("file_name", F.posexplode(lines).alias("line_no", "line")).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "line"
    )


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Names of the files under ``path`` (contents are not read)."""
    return spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_name").alias("file_name"))
