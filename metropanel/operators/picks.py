"""Choosing one row per key, and numbering rows within groups.

``best_per_key`` and ``first_per_key`` are plain ``max`` and ``min`` aggregates over one
struct that holds each column once, so Spark combines partially on the map side: a key
that holds many revisions or copies is reduced to one row per task before the shuffle and
never has to be gathered in one task, as a window over that key would be.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: list[str], choose: Callable[[Column], Column]) -> DataFrame:
    values = [*order, *(c for c in df.columns if c not in keys and c not in order)]
    picked = df.groupBy(*keys).agg(choose(F.struct(*values)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def best_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the row with the greatest ``order`` columns per key (nulls rank lowest).

    The other columns decide among rows that tie on these, so the pick is deterministic.
    """
    return _pick(df, keys, order, F.max)


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` columns per key (nulls rank lowest)."""
    return _pick(df, keys, order, F.min)


def positions(df: DataFrame, partition: list[str], order: list[Column], name: str) -> DataFrame:
    """Number rows within each partition in ``order`` (0-based)."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window) - 1)


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, name: str) -> DataFrame:
    """Rows ranked 1..k per partition; ``row_number() <= k`` lets Spark limit each
    group before the shuffle."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)
