"""Each table job returns exactly what its reference SQL states, on two table sets."""

import pytest

from hitlog.plans import table_jobs
from hitlog.plans.reference_sql import reference_sql

from .compare import assert_same_rows, duckdb_result

SQL = reference_sql()
JOBS = sorted(name for name in SQL if hasattr(table_jobs, name))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, tables_dir, name, scale):
    folder = f"{tables_dir}/{scale}"
    got = getattr(table_jobs, name)(spark, folder)
    assert_same_rows(got, duckdb_result(folder, SQL[name]))
