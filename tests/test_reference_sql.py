"""Every job that has a DuckDB reference statement returns the same rows."""

import pytest

from mobiflow import jobs
from mobiflow.plans.reference_sql import RAW_STATEMENTS, available, reference_sql
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

NAMES = [n for n in available() if hasattr(jobs, n) and n not in RAW_STATEMENTS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(jobs, name)(spark, path))
    want = rows_of_duck(duck(path), reference_sql(name))
    assert_same_rows(got, want, f"{name}@{folder}")
