"""Physical plans: no Python row functions, no Cartesian products, filters and column
pruning reach the scans."""

import json

import pytest

from metropanel.plans.permits import building_permits
from metropanel.plans.sales import sales_quarantine
from metropanel.sources.feeds import Feeds
from tests.jobs import JOBS

STREAMS = {"sales_revisions_stream", "permit_lines_stream", "labor_rates_stream"}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - STREAMS))
def test_plan_shape(spark, data_root, name):
    """No Python functions, no Cartesian products, and every window partitioned."""
    df = JOBS[name](spark, str(data_root / "sf0.001"))
    plan = physical_plan(df)
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    unpartitioned = [n for n in nodes if n["class"].endswith(".WindowExec") and not n.get("partitionSpec")]
    if name == "largest_markets":
        # ranks only the k rows left after a per-partition top-k
        assert len(unpartitioned) == 1 and "TakeOrderedAndProject" in plan
    else:
        assert not unpartitioned


def test_permit_file_filter_is_pushed_to_the_scan(spark, data_root):
    lines = Feeds(spark, str(data_root / "sf0.001")).table("permit_lines")
    plan = physical_plan(building_permits(lines))
    pushed = [part.split("]")[0] for part in plan.split("PushedFilters: [")[1:]]
    assert pushed and all("In(file_name, [ma1401c.txt" in p for p in pushed)


def test_quarantine_reads_only_its_columns(spark, data_root):
    raw = Feeds(spark, str(data_root / "sf0.001")).table("sales_tracker")
    plan = physical_plan(sales_quarantine(raw))
    assert "ReadSchema: struct<table_id:bigint,period_begin:string,median_sale_price:string>" in plan
