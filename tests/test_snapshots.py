"""Test snapshot selection and retention in a directory shared by all layers."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from chartlake.audits.buckets import get_lineage_status, classify_snapshot_retention
from chartlake.functions.naming import BRONZE_PREFIX, GOLD_TABLES, SILVER_PREFIX
from chartlake.plans.history import build_bronze_inventory
from chartlake.sources.snapshots import InputNotFoundError
from chartlake.sources.tables import read_table
from chartlake.star import Star
from tests.support.compare import assert_same_rows, load, collect_rows


def place(store, key: str, written_at: int | None) -> None:
    """Create an empty snapshot directory, omitting the `_SUCCESS` marker if `written_at` is None."""
    snapshot_dir = Path(store.folder.path(key))
    snapshot_dir.mkdir(parents=True)
    if written_at is not None:
        (snapshot_dir / "_SUCCESS").touch()
        os.utime(snapshot_dir / "_SUCCESS", (written_at, written_at))


def test_latest_snapshot_is_selected_by_mtime_within_literal_prefix(store):
    mtimes = {
        "bronze_albums_1": 20,
        "bronze_albums_2": 20,
        "bronze_albums_3": 10,
        "bronze_albums_4": None,
    }
    for key, written_at in {
        **mtimes,
        "silver_bronze_albums_3": 30,
        "bronzeXalbums_5": 40,
    }.items():
        place(store, key, written_at)
    assert store.newest(BRONZE_PREFIX) == "bronze_albums_1"
    assert store.newest(SILVER_PREFIX) == "silver_bronze_albums_3"
    assert not store.finished("bronze?")
    states_df = (
        get_lineage_status(store.listing()).orderBy("bronze_key").select("state")
    )
    assert collect_rows(states_df) == [("unprocessed",), ("unprocessed",), ("current",)]


def test_retention_keeps_unprocessed_bronze_and_lagging_layer(store):
    expected = {
        ("bronze_albums_1", 100): "expired",
        ("silver_bronze_albums_1", 101): "expired",
        ("bronze_albums_2", 200): "unprocessed",
        ("gold_dim_album_3", 290): "recent",
        ("gold_fact_album_parada_3", 300): "recent",
        ("bronze_albums_9", 900): "recent",
        ("silver_bronze_albums_9", 901): "recent",
        ("gold_dim_album_9", 902): "recent",
    }
    for key, written_at in [*expected, ("somebody_elses", 1)]:
        place(store, key, written_at)
    retention_df = classify_snapshot_retention(
        store.listing(), keep=timedelta(seconds=10)
    )
    assert_same_rows(
        retention_df.select("object_key", "verdict"),
        [(key, status) for (key, _), status in expected.items()],
    )


def test_latest_complete_star_schema_never_expires(store):
    seconds_per_day, expected = 86_400, {}
    for day, tables, status in (
        (1, GOLD_TABLES, "expired"),
        (2, GOLD_TABLES, "last_star"),
        (11, GOLD_TABLES[:3], "recent"),
        (12, GOLD_TABLES[3:], "recent"),
    ):
        for table in tables:
            place(store, f"gold_{table}_{day}", day * seconds_per_day)
            expected[f"gold_{table}_{day}"] = status
    assert_same_rows(
        classify_snapshot_retention(store.listing()).select("object_key", "verdict"),
        expected.items(),
    )


def test_missing_snapshot_raises_input_not_found(store):
    with pytest.raises(InputNotFoundError, match=BRONZE_PREFIX):
        build_bronze_inventory(store)


def test_incomplete_star_schema_is_skipped(store):
    for table in GOLD_TABLES:
        place(store, f"gold_{table}_2.parquet", None if table == "dim_album" else 2)
    with pytest.raises(InputNotFoundError):
        Star.newest(store)


def test_failed_write_is_not_listed(spark, store):
    failing_df = spark.range(2).withColumn(
        "value", when(col("id") == 1, raise_error("made-up failure")).cast("int")
    )
    for write in (
        lambda: store.write(failing_df, "0"),
        lambda: store.write_each(failing_df, col("id"), ["0", "1"]),
    ):
        with pytest.raises(Exception, match="made-up failure"):
            write()
    assert not store.finished()
