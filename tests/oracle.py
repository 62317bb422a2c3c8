"""Compare a Spark result with DuckDB SQL over the same feed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

FEED_TABLES = [
    "market_list", "region_crosswalk", "home_values", "rent_index", "labor_metro", "labor_national",
    "permit_lines", "geo_enrichment", "unemployment_multiplier", "sales_tracker",
]

ORACLE_DIR = Path(__file__).resolve().parent.parent / "metropanel" / "plans" / "oracle"


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return _norm(float(value))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, int):
        return value
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, folder: str, sql: str) -> list[str]:
    """Problems found: column names, then rows missing on either side."""
    cols, duck = duck_rows(folder, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark={spark_df.columns} duck={cols}")
        return problems
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(duck)
    missing = want - got
    extra = got - want
    if missing or extra:
        problems.append(
            f"rows spark={sum(got.values())} duck={sum(want.values())}; "
            f"only in duck {sum(missing.values())}: {list(missing)[:3]}; "
            f"only in spark {sum(extra.values())}: {list(extra)[:3]}"
        )
    return problems
