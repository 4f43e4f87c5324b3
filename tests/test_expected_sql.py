"""Every batch job equals its expected DuckDB SQL on the small and the odd tables."""

import pytest

from fleetlens.plans import jobs, expected_sql
from fleetlens.plans.result_check import compare, duckdb_result
from tests.conftest import tables

JOBS = sorted(
    p.stem for p in expected_sql.SQL_DIR.glob("*.sql") if p.stem != "readings" and hasattr(jobs, p.stem)
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_expected_sql(spark, name, folder):
    d = tables(folder)
    expected = duckdb_result(expected_sql.load(name), d)
    problems = compare(getattr(jobs, name)(spark, d), expected)
    assert not problems, problems
