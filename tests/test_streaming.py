"""Incremental loaders end in the same tables as the batch jobs, for any split of the
feed into arriving files, and a restart neither loses nor repeats a batch."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metropanel.plans.labor import unemployment_panel_job
from metropanel.plans.permits import building_permits_job
from metropanel.plans.sales import sales_feed_typed_job, sales_quarantine_job
from metropanel.streaming.labor_rates import labor_rates_stream_job
from metropanel.streaming.permit_lines import permit_lines_stream_job
from metropanel.streaming.sales_revisions import OUTPUT_COLUMNS, read_sales_quarantine, sales_revisions_stream_job
from tests.oracle import normalise

STATIC = ["market_list", "labor_national", "geo_enrichment"]


def split_feed(source, target, name, parts, order=None, seed=7):
    """Write one feed as ``parts`` files; returns their paths in arrival order."""
    table = pq.read_table(source / f"{name}.parquet")
    if order == "shuffle":
        import numpy as np

        table = table.take(np.random.default_rng(seed).permutation(table.num_rows))
    elif order is not None:
        table = table.sort_by(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = target / f"{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def same_rows(a, b):
    return normalise(tuple(r) for r in a.collect()) == normalise(tuple(r) for r in b.collect())


@pytest.fixture
def feeds(data_root, tmp_path):
    source = data_root / "odd"
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    for name in STATIC:
        shutil.copy(source / f"{name}.parquet", arriving / f"{name}.parquet")
    return source, arriving, tmp_path / "home"


def test_sales_revisions_any_order_and_restart(spark, feeds):
    source, arriving, home = feeds
    staged = arriving.parent / "staged"
    staged.mkdir()
    paths = split_feed(source, staged, "sales_tracker", 5, order="shuffle")
    for path in paths[:2]:
        shutil.move(path, arriving / path.name)
    sales_revisions_stream_job(spark, str(arriving), str(home))
    for path in paths[2:]:
        shutil.move(path, arriving / path.name)
    result = sales_revisions_stream_job(spark, str(arriving), str(home))
    expected = sales_feed_typed_job(spark, str(source)).select(*OUTPUT_COLUMNS)
    assert same_rows(result, expected)
    again = sales_revisions_stream_job(spark, str(arriving), str(home))
    assert same_rows(again, expected)
    batch_quarantine = sales_quarantine_job(spark, str(source))
    assert same_rows(read_sales_quarantine(spark, str(home)), batch_quarantine)


def test_permit_lines_split_within_files(spark, feeds):
    source, arriving, home = feeds
    split_feed(source, arriving, "permit_lines", 4, order="line_no")
    result = permit_lines_stream_job(spark, str(arriving), str(home))
    assert same_rows(result, building_permits_job(spark, str(source)))
    rerun = permit_lines_stream_job(spark, str(arriving), str(home))
    assert rerun.count() == result.count()


def test_a_new_checkpoint_over_old_tables_loses_and_repeats_nothing(spark, feeds):
    source, arriving, home = feeds
    split_feed(source, arriving, "permit_lines", 3, order="line_no")
    split_feed(source, arriving, "sales_tracker", 2)
    permit_lines_stream_job(spark, str(arriving), str(home / "first"))
    sales_revisions_stream_job(spark, str(arriving), str(home))
    (home / "checkpoint").rename(home / "old checkpoint")
    late = pq.read_table(source / "sales_tracker.parquet").slice(0, 1).to_pylist()
    late[0] |= {"table_id": 777, "period_begin": "2020-01-01"}
    pq.write_table(pa.Table.from_pylist(late, pq.read_schema(source / "sales_tracker.parquet")), arriving / "sales_tracker-9.parquet")
    assert sales_revisions_stream_job(spark, str(arriving), str(home)).where("geo_id = '777'").count() == 1
    again = permit_lines_stream_job(spark, str(arriving), str(home / "second"))
    assert same_rows(again, building_permits_job(spark, str(source)))


def test_labor_rates_stream(spark, feeds):
    source, arriving, home = feeds
    split_feed(source, arriving, "labor_metro", 3)
    result = labor_rates_stream_job(spark, str(arriving), str(home))
    assert same_rows(result, unemployment_panel_job(spark, str(source)))
    rerun = labor_rates_stream_job(spark, str(arriving), str(home))
    assert same_rows(rerun, result)


def test_permit_lines_in_a_folder_of_part_files(spark, feeds):
    source, arriving, home = feeds
    spark.read.parquet(str(source / "permit_lines.parquet")).repartition(3).write.parquet(str(arriving / "permit_lines.parquet"))
    assert same_rows(permit_lines_stream_job(spark, str(arriving), str(home)), building_permits_job(spark, str(source)))


def test_labor_rates_in_a_folder_of_part_files(spark, feeds):
    source, arriving, home = feeds
    spark.read.parquet(str(source / "labor_metro.parquet")).repartition(3).write.parquet(str(arriving / "labor_metro.parquet"))
    assert same_rows(labor_rates_stream_job(spark, str(arriving), str(home)), unemployment_panel_job(spark, str(source)))


def test_sales_revisions_in_a_folder_of_part_files(spark, feeds):
    source, arriving, home = feeds
    spark.read.parquet(str(source / "sales_tracker.parquet")).repartition(3).write.parquet(str(arriving / "sales_tracker.parquet"))
    expected = sales_feed_typed_job(spark, str(source)).select(*OUTPUT_COLUMNS)
    assert same_rows(sales_revisions_stream_job(spark, str(arriving), str(home)), expected)
