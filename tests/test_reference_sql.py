"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tests.jobs import JOBS
from tests.oracle import ORACLE_DIR, compare

SQL = {path.stem: path.read_text() for path in sorted(ORACLE_DIR.glob("*.sql"))}


def test_every_reference_sql_names_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    source = str(data_root / folder)
    problems = compare(JOBS[name](spark, source), source, SQL[name])
    assert not problems, problems
