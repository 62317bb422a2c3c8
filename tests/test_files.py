"""Raw-file connectors: writing feed tables out in their landed layouts and reading
them back gives the same rows (extra files and names are made up for the test)."""

import csv
import re

import pyarrow.parquet as pq

from metropanel import schemas
from metropanel.sources.files import (
    landed_files,
    read_csv_table,
    read_labor_series,
    read_metric_files,
    read_national_series,
    read_permit_files,
)
from tests.oracle import normalise


def rows_of(df):
    return normalise(tuple(r) for r in df.collect())


def test_metric_csvs_round_trip(spark, data_root, tmp_path):
    source = data_root / "odd"
    paths = []
    for table, file_name in (("home_values", "Metro_zhvi_sm_month.csv"), ("rent_index", "Metro_ZORI_sm_month.csv")):
        arrow = pq.read_table(source / f"{table}.parquet")
        header = [re.sub(r"^m(\d{4})_(\d{2})(?:_(\d{2}))?$", lambda m: "-".join(g for g in m.groups() if g), c)
                  for c in arrow.column_names]
        with open(tmp_path / file_name, "w", newline="") as f:
            writer = csv.writer(f)
            writer.writerow(header)
            for row in arrow.to_pylist():
                writer.writerow(["" if v is None else repr(v) if isinstance(v, float) else v for v in row.values()])
        paths.append(str(tmp_path / file_name))
    (tmp_path / "notes.csv").write_text("a,b\n1,2\n")
    frames = read_metric_files(spark, paths + [str(tmp_path / "notes.csv")])
    assert set(frames) == {"home_values", "rent_index"}
    for table, df in frames.items():
        expected = spark.read.parquet(str(source / f"{table}.parquet"))
        assert df.columns == expected.columns
        assert rows_of(df.select(*expected.columns)) == rows_of(expected)


def test_csv_table_picks_columns_by_name(spark, tmp_path):
    path = tmp_path / "markets.csv"
    path.write_text("Geo_Name,Extra,Geo_ID\nAlder TX,x,26420\nBirch MA,y,oops\n")
    df = read_csv_table(spark, str(path), schemas.MARKET_LIST)
    assert {tuple(r) for r in df.collect()} == {(None, "Birch MA"), (26420, "Alder TX")}


def test_labor_text_round_trip(spark, data_root, tmp_path):
    arrow = pq.read_table(data_root / "odd" / "labor_metro.parquet").to_pylist()
    lines = ["series_id\tyear\tperiod\tvalue\tfootnote_codes"]
    for row in arrow:
        fields = [row["series_id"], row["year"], row["period"], row["value"], row["footnote_codes"]]
        while fields and fields[-1] is None:
            fields.pop()
        lines.append("\t".join("" if v is None else v for v in fields))
    (tmp_path / "la.data.Metro").write_text("\n".join(lines) + "\n")
    got = read_labor_series(spark, str(tmp_path / "la.data.Metro"))
    expected = spark.read.parquet(str(data_root / "odd" / "labor_metro.parquet"))

    def blank_to_null(df):
        # an absent middle field and an empty one read back alike
        from pyspark.sql import functions as F
        return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])

    assert rows_of(blank_to_null(got)) == rows_of(blank_to_null(expected))


def test_national_export_round_trip(spark, data_root, tmp_path):
    arrow = pq.read_table(data_root / "odd" / "labor_national.parquet").to_pylist()
    data = [r for r in arrow if re.match(r"^\d{4}-\d{2}-\d{2}$", r["observation_date"] or "")]
    preamble = [f"note {i}" for i in range(10)]
    body = [f"{r['observation_date']},{'' if r['UNRATE'] is None else repr(r['UNRATE'])}" for r in data]
    (tmp_path / "UNRATE.csv").write_text("\n".join(preamble + ["observation_date,UNRATE"] + body) + "\n")
    got = read_national_series(spark, str(tmp_path / "UNRATE.csv"))
    assert rows_of(got) == normalise((r["observation_date"], r["UNRATE"]) for r in data)


def test_survey_files_round_trip(spark, data_root, tmp_path):
    lines = spark.read.parquet(str(data_root / "sf0.001" / "permit_lines.parquet"))
    by_file = {}
    for row in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(row.file_name, []).append(row.line)
    folder = tmp_path / "bps"
    folder.mkdir()
    for name, text in by_file.items():
        (folder / name).write_text("\n".join(text) + "\n", newline="")
    got = read_permit_files(spark, str(folder))
    expected = {(name, i, line) for name, text in by_file.items() for i, line in enumerate(text)}
    assert {tuple(r) for r in got.collect()} == expected
    assert {r.file_name for r in landed_files(spark, str(folder)).collect()} == set(by_file)


def test_csv_table_without_any_declared_column_is_rejected(spark, tmp_path):
    import pytest

    path = tmp_path / "other.csv"
    path.write_text("a,b\n1,2\n")
    with pytest.raises(ValueError):
        read_csv_table(spark, str(path), schemas.MARKET_LIST)


def test_wide_file_without_region_id_is_rejected(spark, tmp_path):
    import pyarrow as pa
    import pytest

    from metropanel.sources.feeds import FeedError, Feeds

    pq.write_table(pa.table({"RegionName": ["A"], "m2014_01_31": [1.0]}), tmp_path / "home_values.parquet")
    with pytest.raises(FeedError):
        Feeds(spark, str(tmp_path)).table("home_values")


def test_each_metric_file_keeps_its_own_months(spark, tmp_path):
    head = "RegionID,SizeRank,RegionName,RegionType,StateName"
    (tmp_path / "Metro_zhvi_a.csv").write_text(f"{head},2020-01-31\n1,1,A,msa,TX,10\n")
    (tmp_path / "Metro_zhvi_b.csv").write_text(f"{head},2020-02-29\n2,2,B,msa,TX,20\n")
    both = read_metric_files(spark, [str(tmp_path / f"Metro_zhvi_{x}.csv") for x in "ab"])["home_values"]
    assert {(r.RegionID, r.m2020_01_31, r.m2020_02_29) for r in both.collect()} == {(1, 10.0, None), (2, None, 20.0)}


def test_national_export_with_a_short_preamble(spark, tmp_path):
    (tmp_path / "UNRATE.csv").write_text("note\nobservation_date,UNRATE\n2020-01-01,3.5\n2020-02-01,\n")
    got = read_national_series(spark, str(tmp_path / "UNRATE.csv"))
    assert {tuple(r) for r in got.collect()} == {("2020-01-01", 3.5), ("2020-02-01", None)}


def test_csv_table_that_lacks_one_column_is_rejected(spark, tmp_path):
    import pytest

    (tmp_path / "markets.csv").write_text("GeoID,Geo_Name\n1,A\n")
    with pytest.raises(ValueError):
        read_csv_table(spark, str(tmp_path / "markets.csv"), schemas.MARKET_LIST)
