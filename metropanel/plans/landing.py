"""Landing the raw feed files, as delivered, as the tables that the other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropanel import schemas
from metropanel.functions.text import strip
from metropanel.sources.files import read_csv_table, read_labor_series, read_metric_files, read_national_series, read_permit_files
from metropanel.sources.tables import Tables


def read_raw_feeds(spark: SparkSession, files: dict[str, str], metric_files: list[str]) -> dict[str, DataFrame]:
    """The raw files as feed tables by name.

    ``files`` has the path of each feed but the wide ones, whose files, one for each period,
    are told apart by their names. Blank permit lines are left out. A declared column that a
    file lacks is an error.
    """
    found = {name: read_csv_table(spark, files[name], schemas.RAW_TABLES[name]) for name in ("market_list", "sales_tracker")}
    found |= read_metric_files(spark, metric_files)
    found["labor_metro"] = read_labor_series(spark, files["labor_metro"])
    found["labor_national"] = read_national_series(spark, files["labor_national"])
    found["permit_lines"] = read_permit_files(spark, files["permit_lines"]).where(strip("line") != "")
    missing = set(schemas.WIDE_TABLES) - set(found)
    if missing:
        raise ValueError(f"no files of {sorted(missing)} among {metric_files}")
    return found


def _figures(df: DataFrame, names: list[str], kind: str) -> DataFrame:
    """Filled cells and their sum for each of some columns, all read as ``kind``."""
    cells = df.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name in names]).unpivot([], names, "column_name", "value")
    filled = strip("value") != "" if kind == "string" else F.col("value").isNotNull()
    total = F.lit(None).cast("double") if kind == "string" else F.sum("value")
    return cells.groupBy("column_name").agg(F.count_if(filled).alias("filled"), total.alias("total"))


def feed_figures(tables: dict[str, DataFrame]) -> DataFrame:
    """For each column of each feed: its rows, the filled ones among them, and the sum of its numbers.

    ``line_no`` is left out, as it numbers lines and isn't delivered.
    """
    parts = []
    for feed, df in tables.items():
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != "line_no"]
        names = [c for c in df.columns if c != "line_no"]
        found = _figures(df, [c for c in names if c not in numeric], "string")
        if numeric:
            found = found.unionByName(_figures(df, numeric, "double"))
        # An empty feed has its columns too.
        listed = df.agg(F.count("*").alias("rows")).select("rows", F.explode(F.array(*map(F.lit, names))).alias("column_name"))
        parts.append(listed.join(found, "column_name", "left").select(F.lit(feed).alias("feed"), "column_name", "rows", F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"), "total"))
    return reduce(DataFrame.unionByName, parts)


def land_raw_feeds(spark: SparkSession, files: dict[str, str], metric_files: list[str], store: Tables) -> DataFrame:
    """Publish each raw feed as a table, and return the figures of every column as landed."""
    names = []
    for name, df in read_raw_feeds(spark, files, metric_files).items():
        store.publish(df, name)
        names.append(name)
    return feed_figures({name: store.read(name) for name in names})
