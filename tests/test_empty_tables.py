"""On empty input, each job returns an empty or fixed-size result, or raises `InputNotFoundError`."""

import pytest

from chartlake.cli import find_jobs
from chartlake.sources.snapshots import InputNotFoundError

JOBS = find_jobs()
JOBS_REQUIRING_RUN = {
    "silver_normalize_job",
    "gold_star_job",
    "daily_run_resume",
    "scan_latest_snapshot",
    "refresh_new_snapshots",
}
FIXED_ROW_COUNTS = {
    "crawl_year_pages": 74,
    "manifest_coverage": 74,
    "crawl_live_site": 75,
    "approx_dimension_sizes": 1,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    if name in JOBS_REQUIRING_RUN:
        with pytest.raises(InputNotFoundError):
            JOBS[name](spark, empty_dir)
    else:
        assert len(JOBS[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )
