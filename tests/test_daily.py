"""Tests for failure handling, retries and restarts in the daily run."""

import pytest

from chartlake.lake import open_lake
from chartlake.plans import daily
from chartlake.settings import Settings
from chartlake.sources.tables import filter_by_runs, read_table
from tests.support.calls import count_calls
from tests.support.compare import load
from tests.support.made_up import RUNS


@pytest.fixture
def lake(spark, store):
    return open_lake(spark, Settings(store.folder.uri))


@pytest.fixture
def pages(spark, odd_dir):
    return [
        read_table(spark, odd_dir, name) for name in ("album_pages", "catalog_pages")
    ]


def test_retries_failed_task_and_skips_completed_run(spark, lake, pages, monkeypatch):
    count_calls(monkeypatch, daily, "publish_silver", failures=1)
    run = daily.DailyRun(lake, RUNS[3])
    report = run.from_pages(*pages)
    assert report.landing.failed_runs == [str(RUNS[3])]
    assert report.landing.skipped_pages == 6
    assert (
        report.keys["albums_silver"] == "silver_bronze_albums_20240310_023000.parquet"
    )
    snapshots = lake.store.finished()
    assert sorted(report.keys.values()) == list(snapshots) and len(snapshots) == 7
    assert spark.sql(
        "SELECT * FROM fact_album_parada ANTI JOIN dim_album USING (album_id)"
    ).isEmpty()

    assert run.from_pages(*pages) == report
    assert lake.store.finished() == snapshots


def test_exhausted_retries_stop_downstream_layers(lake, pages, monkeypatch):
    count_calls(monkeypatch, daily, "publish_silver", failures=2)
    with pytest.raises(OSError):
        daily.DailyRun(lake, RUNS[2]).from_pages(*pages)
    assert list(lake.store.finished()) == ["bronze_albums_20240310_023000.parquet"]


def test_publishes_nothing_when_all_crawls_fail(lake, pages):
    report = daily.DailyRun(lake, RUNS[3]).from_pages(
        filter_by_runs(pages[0], RUNS[3:]), pages[1]
    )
    assert (report.keys, report.landing.failed_runs) == ({}, [str(RUNS[3])])
    assert not lake.store.finished()
