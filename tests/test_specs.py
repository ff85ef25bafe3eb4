"""Test that every job with a SQL spec returns the same rows and column types as that spec."""

from pathlib import Path

import pytest

import chartlake
from chartlake.cli import JOB_PACKAGES, find_jobs
from chartlake.specs import get_sql_spec
from tests.support.compare import assert_matches_sql

JOBS = find_jobs()
PACKAGE_DIR = Path(chartlake.__file__).parent
SQL_SPEC_NAMES = sorted(
    path.stem
    for package in JOB_PACKAGES
    for path in PACKAGE_DIR.glob(f"{package}/sql/*.sql")
)


@pytest.mark.parametrize("name", SQL_SPEC_NAMES)
def test_job_matches_sql_spec(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), get_sql_spec(JOBS[name]), data_dir)
