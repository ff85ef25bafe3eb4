"""Tests for reading input tables from a snapshot store instead of an input directory."""

import pytest

from chartlake.analytics.albums import star_album_entries
from chartlake.audits.buckets import snapshot_lineage_audit
from chartlake.functions.naming import bronze_key
from chartlake.plans.catalog import Catalog
from chartlake.plans.gold import build_dim_album, write_gold
from chartlake.plans.history import (
    archive_runs,
    bronze_snapshot_diff,
    scan_latest_snapshot,
)
from chartlake.plans.silver import silver_backfill
from chartlake.settings import Settings
from chartlake.sources.snapshots import InputNotFoundError, SnapshotStore
from chartlake.sources.tables import SCHEMAS, filter_by_run, read_latest_run, read_table
from chartlake.specs import get_sql_spec
from tests.support import brute_force as brute
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    load,
    collect_rows,
)
from tests.support.made_up import RUNS


@pytest.fixture(scope="module")
def root(spark, odd_dir, tmp_path_factory) -> str:
    """Return the root URI of a snapshot store with silver and gold layers built from its bronze layer."""
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("lake")))
    root = store.folder.uri
    archive_runs(store, read_table(spark, odd_dir, "bronze_rows"))
    silver_backfill(spark, root, Settings(root))
    silver = read_latest_run(spark, root, "silver_rows")
    write_gold(
        store,
        silver,
        Catalog.newest(read_table(spark, odd_dir, "catalog_pages")),
        RUNS[-1],
    )
    return root


@pytest.mark.parametrize(
    "name", [name for name in SCHEMAS if not name.endswith("_pages")]
)
def test_snapshot_schemas_match_input_tables(spark, odd_dir, root, name):
    assert (
        read_table(spark, root, name).dtypes == read_table(spark, odd_dir, name).dtypes
    )


def test_reports_run_on_snapshot_store(spark, odd_dir, root):
    assert_matches_sql(
        bronze_snapshot_diff(spark, root), get_sql_spec(bronze_snapshot_diff), odd_dir
    )
    assert_same_rows(
        build_dim_album(spark, root),
        collect_rows(read_table(spark, root, "served_albums")),
    )
    expected_states = {
        (bronze_key(row.run_ts), "current") for row in load(odd_dir, "bronze_rows")
    }
    assert_same_rows(
        snapshot_lineage_audit(spark, root).select("bronze_key", "state"),
        expected_states,
    )

    latest = sorted(
        (row for row in load(odd_dir, "bronze_rows") if row.run_ts == RUNS[-1]),
        key=lambda row: row.row_id,
    )
    silver = brute.silver(
        [
            (row.posicao, row.artista, row.album, row.ano, row.entradas_nas_paradas)
            for row in latest
        ]
    )
    assert_same_rows(
        star_album_entries(spark, root),
        [(fact[0], *fact[4:]) for fact in brute.build_flat_star(silver)],
    )


@pytest.mark.parametrize("name", SCHEMAS)
def test_missing_table_raises_input_not_found(spark, tmp_path, name):
    with pytest.raises(InputNotFoundError, match=f"no {name}.parquet in {tmp_path}"):
        read_table(spark, str(tmp_path), name)


def test_rejects_overwriting_source_snapshot(spark, odd_dir, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "my lake"))
    latest_run = filter_by_run(read_table(spark, odd_dir, "bronze_rows"), RUNS[-1])
    archive_runs(store, latest_run)
    with pytest.raises(ValueError, match="read from it"):
        scan_latest_snapshot(spark, store.folder.uri, Settings(store.folder.uri))
    assert (
        read_table(spark, store.folder.uri, "bronze_rows").count() == latest_run.count()
    )
