"""Streaming jobs produce the same tables regardless of input batching, ordering and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from chartlake.runtime import create_small_table
from chartlake.settings import Settings
from chartlake.specs import get_sql_spec
from chartlake.streaming import layers, monitors
from chartlake.streaming.feeds import KeyedTable
from tests.support import brute_force as brute
from tests.support.calls import count_calls
from tests.support.compare import assert_matches_sql, assert_same_rows, load
from tests.support.made_up import make_arrow_table, generate_edge_case_tables


def run_stream_with_restart(spark, job, table: str, data_dir: Path):
    """Run the job on two out-of-order files, simulate a crash before the second commit, and restart with a third."""
    tables = generate_edge_case_tables()
    rows = tables.pop(table)
    source_dir = data_dir / f"{table}.parquet"
    source_dir.mkdir()
    for name, static_rows in tables.items():
        pq.write_table(
            make_arrow_table(name, static_rows), data_dir / f"{name}.parquet"
        )
    settings = Settings(str(data_dir / "lake"), files_per_batch=1)

    for file_index in (0, 1):
        pq.write_table(
            make_arrow_table(table, rows[file_index::3]),
            source_dir / f"{file_index}.parquet",
        )
    job(spark, str(data_dir), settings)
    [commits_dir] = data_dir.glob("lake/streams/*/checkpoint/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink()
    pq.write_table(make_arrow_table(table, rows[2::3]), source_dir / "2.parquet")
    return job(spark, str(data_dir), settings)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (layers.stream_refresh_gold, "bronze_rows"),
        (layers.stream_album_state, "bronze_rows"),
        (layers.stream_new_chart_entries, "silver_rows"),
        (monitors.stream_fetch_health, "album_pages"),
        (monitors.stream_layer_handoff, "bucket_objects"),
    ],
)
def test_output_is_unaffected_by_batching_and_replay(
    spark, odd_dir, tmp_path, job, table
):
    assert_matches_sql(
        run_stream_with_restart(spark, job, table, tmp_path), get_sql_spec(job), odd_dir
    )


def test_pages_are_ingested_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    rows = [
        (page.fetch_id, row_no, page.run_ts, page.page_year, *row)
        for page in brute.get_successful_fetches(load(odd_dir, "album_pages"))
        for row_no, row in enumerate(brute.album_rows(page.html), 1)
    ]
    valid_df = run_stream_with_restart(
        spark, layers.stream_pages_to_bronze, "album_pages", tmp_path
    )
    assert_same_rows(valid_df, [row for row in rows if None not in row])
    bronze = spark.read.parquet(str(tmp_path / "lake/streams/bronze/table"))
    assert_same_rows(
        bronze.filter("quarantined = 'true'").select(valid_df.columns),
        [row for row in rows if None in row],
    )


@pytest.mark.parametrize(
    ("on_disk", "state_file"), [(True, "1.changelog"), (False, "1.delta")]
)
def test_settings_control_state_store_provider_and_partitions(
    spark, odd_dir, store, on_disk, state_file
):
    settings = Settings(store.folder.uri, state_partitions=3, state_on_disk=on_disk)
    assert_matches_sql(
        layers.stream_album_state(spark, odd_dir, settings),
        get_sql_spec(layers.stream_album_state),
        odd_dir,
    )
    assert (
        len(
            list(
                Path(store.folder.uri).glob(
                    f"streams/album_state/checkpoint/state/0/*/{state_file}"
                )
            )
        )
        == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_three_batches_trigger_one_gold_build_retried_on_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    source_dir = tmp_path / "bronze_rows.parquet"
    source_dir.mkdir()
    for i in range(3):
        pq.write_table(
            make_arrow_table("bronze_rows", tables["bronze_rows"][i::3]),
            source_dir / f"{i}.parquet",
        )
    pq.write_table(
        make_arrow_table("catalog_pages", []), tmp_path / "catalog_pages.parquet"
    )
    settings = Settings(str(tmp_path / "lake"), files_per_batch=1)
    calls = count_calls(monkeypatch, layers, "write_gold", failures=1)
    with pytest.raises(OSError):
        layers.stream_refresh_gold(spark, str(tmp_path), settings)
    facts = layers.stream_refresh_gold(spark, str(tmp_path), settings)
    assert_matches_sql(facts, get_sql_spec(layers.stream_refresh_gold), odd_dir)
    assert calls["write_gold"] == 2


def test_restart_without_new_input_writes_nothing(spark, odd_dir, store):
    layers.stream_refresh_gold(spark, odd_dir, Settings(store.folder.uri))
    published = store.finished()
    facts = layers.stream_refresh_gold(spark, odd_dir, Settings(store.folder.uri))
    assert store.finished() == published and len(published) == 6
    assert_matches_sql(facts, get_sql_spec(layers.stream_refresh_gold), odd_dir)


def test_keyed_table_upserts_survive_compaction_and_replays(spark, store):
    schema = StructType.fromDDL("name string, value int")
    table = KeyedTable(store, ["name"], schema, compact_after=2)
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4):
        changes = {None: batch_id, f"key {batch_id % 4}": batch_id}
        table.upsert(create_small_table(spark, changes.items(), schema), batch_id)
        expected |= changes
    assert_same_rows(table.read(), expected.items())
    assert sum(part.endswith("full") for part in store.finished()) == 2
