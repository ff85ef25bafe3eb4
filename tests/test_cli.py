"""Tests for the command-line interface and job settings."""

from datetime import datetime
from unittest.mock import Mock

import pytest

from chartlake import cli
from chartlake.settings import PASSWORD_ENV_VAR, Settings, parse_run_time
from tests.support.made_up import RUNS, write_tables


@pytest.fixture(autouse=True)
def reuse_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, options: spark)


def test_job_publishes_under_configured_root(spark, odd_dir, store, tmp_path):
    cli.main(
        [
            "silver_normalize_job",
            odd_dir,
            "--root",
            store.folder.uri,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    [key] = store.finished()
    result_df = spark.read.parquet(str(tmp_path / "result"))
    snapshot_df = spark.read.parquet(store.folder.path(key))
    assert result_df.count() == snapshot_df.count() > 0


def test_prints_report_to_stdout(odd_dir, capsys):
    assert cli.main(["star_orphan_check", odd_dir]) == 0
    assert "fact_album" in capsys.readouterr().out


def test_failed_crawl_returns_nonzero_exit_code(tmp_path, store):
    data_dir = write_tables(
        tmp_path,
        {"album_pages": [(1, RUNS[0], 1950, 1, "url", RUNS[0], None, "dns", None)]},
    )
    assert cli.main(["daily_run_end_to_end", data_dir, "--root", store.folder.uri]) == 1
    assert not store.finished()


def test_passes_spark_config_to_session(spark, odd_dir, monkeypatch):
    mock_build_session = Mock(return_value=spark)
    monkeypatch.setattr(cli, "build_session", mock_build_session)
    cli.main(
        [
            "first_artist_rows",
            odd_dir,
            "--master",
            "yarn",
            "--conf",
            "a=b=c",
            "--conf",
            "d=",
        ]
    )
    mock_build_session.assert_called_once_with("yarn", {"a": "b=c", "d": ""})


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.find_jobs())


def test_settings_load_from_session_and_omit_password_from_repr(spark, monkeypatch):
    session = spark.newSession()
    options = {
        "root": "s3a://bucket/landing",
        "runTime": "2024-05-01T12:00",
        "serving.user": "loader",
    }
    for name, value in options.items():
        session.conf.set(f"spark.chartlake.{name}", value)
    # Dummy password, used only in this test.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-real-one")
    settings = Settings.from_session(session)
    credentials = {"user": "loader", "password": "not-a-real-one"}
    assert settings == Settings(
        "s3a://bucket/landing",
        serving_properties=credentials,
        run_time=datetime(2024, 5, 1, 12),
    )
    assert "not-a-real-one" not in repr(settings)


def test_run_time_with_offset_is_converted_to_utc():
    assert parse_run_time("2024-05-01T01:30+02:00") == datetime(2024, 4, 30, 23, 30)


def test_rejects_invalid_boolean_setting(spark):
    session = spark.newSession()
    session.conf.set("spark.chartlake.matchYear", "TRUE")
    assert Settings.from_session(session).match_year
    session.conf.set("spark.chartlake.matchYear", "yes")
    with pytest.raises(ValueError, match="yes"):
        Settings.from_session(session)
