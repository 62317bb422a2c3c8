"""Reshaping wide feeds into long panels."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_of_column(name: str) -> dt.date:
    """'m2014_01_31' or 'm2014_01' -> 2014-01-01."""
    match = re.match(r"^m(\d{4})_(\d{2})", name)
    if not match:
        raise ValueError(f"{name!r} is not a month column")
    return dt.date(int(match.group(1)), int(match.group(2)), 1)


def unpivot_months(
    wide: DataFrame,
    id_cols: list[str],
    month_cols: list[str],
    value_name: str,
    min_year: int | None = None,
) -> DataFrame:
    """One row per wide row and month column (null cells kept), month as a date.

    Columns before ``min_year`` are dropped before the unpivot, because a filter on the
    month label cannot be pushed below the expand that unpivot becomes.
    """
    kept = [c for c in month_cols if min_year is None or month_of_column(c).year >= min_year]
    if not kept:
        raise ValueError("no month columns left to unpivot")
    long = wide.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in kept]).unpivot(
        id_cols, kept, "month_column", value_name
    )
    month = F.make_date(
        F.substring("month_column", 2, 4).cast("int"),
        F.substring("month_column", 7, 2).cast("int"),
        F.lit(1),
    )
    return long.withColumn("month", month).drop("month_column")
