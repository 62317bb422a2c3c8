"""Writing small, hand-made feed tables for tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from metropanel import schemas

_ARROW = {
    "StringType()": pa.string(),
    "LongType()": pa.int64(),
    "IntegerType()": pa.int32(),
    "DoubleType()": pa.float64(),
    "TimestampType()": pa.timestamp("us", tz="UTC"),
}


def arrow_schema(struct) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[str(f.dataType)]) for f in struct.fields])


def write_table(folder: Path, name: str, rows: list[dict], schema: pa.Schema | None = None) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    schema = schema or arrow_schema(schemas.RAW_TABLES[name])
    columns = {field.name: [row.get(field.name) for row in rows] for field in schema}
    pq.write_table(pa.table(columns, schema=schema), folder / f"{name}.parquet")


def write_wide(folder: Path, name: str, rows: list[dict], month_columns: list[str]) -> None:
    fields = [("RegionID", pa.int64()), ("SizeRank", pa.int32()), ("RegionName", pa.string()),
              ("RegionType", pa.string()), ("StateName", pa.string())]
    fields += [(c, pa.float64()) for c in month_columns]
    write_table(folder, name, rows, pa.schema(fields))


def empty_feeds(folder: Path, names: list[str]) -> None:
    for name in names:
        write_table(folder, name, [])
