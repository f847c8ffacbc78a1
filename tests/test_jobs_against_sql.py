"""Test each deterministic job against its reference SQL query."""

from importlib.resources import files

import pytest

from seriesprep.plans import sql
from seriesprep.plans.catalog import JOBS
from tests.comparison import assert_same_rows, run_sql
from tests.support import get_physical_plan

JOBS_WITH_SQL = sorted(
    job for job in JOBS if files(sql).joinpath(f"{job}.sql").is_file()
)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    result = JOBS[job].run(spark, data_dir)
    plan = get_physical_plan(result)
    assert_same_rows(result, run_sql(sql.get_job_sql(job), data_dir))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "Python", "InArrow")
        if node in plan
    ]
