"""Test refreshing layers from snapshots written by an external process."""

from pathlib import Path

import pandas as pd
import pytest

from chartlake.functions.naming import BRONZE_PREFIX, bronze_key
from chartlake.plans import gold
from chartlake.plans.history import build_bronze_inventory
from chartlake.plans.refresh import refresh_layers
from chartlake.sources.layers import BRONZE_COLUMN_MAPPING, read_bronze, read_silver
from chartlake.sources.tables import read_table
from chartlake.specs import get_sql_spec
from chartlake.streaming.layers import stream_refresh_gold
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    load,
    collect_rows,
)
from tests.support.made_up import RUNS

LATEST_FACTS_SQL = get_sql_spec(stream_refresh_gold)


@pytest.fixture
def bronze(spark, odd_dir):
    return read_table(spark, odd_dir, "bronze_rows")


@pytest.fixture
def catalog_pages(spark, odd_dir):
    return read_table(spark, odd_dir, "catalog_pages")


def upload_snapshot(store, key: str, pdf: pd.DataFrame) -> None:
    """Write a snapshot to the store as a single Parquet file, as a single-node tool would."""
    Path(store.folder.uri).mkdir(exist_ok=True)
    pdf.to_parquet(store.folder.path(key), row_group_size=7)


def test_single_file_bronze_snapshot_is_numbered_in_file_order(
    odd_dir, store, catalog_pages
):
    latest_rows = sorted(
        (row for row in load(odd_dir, "bronze_rows") if row.run_ts == RUNS[3]),
        key=lambda row: row.row_id,
    )
    pdf = pd.DataFrame(map(vars, latest_rows))[list(BRONZE_COLUMN_MAPPING)].rename(
        columns=BRONZE_COLUMN_MAPPING
    )
    key = bronze_key(RUNS[2])
    upload_snapshot(store, key, pdf)
    assert store.newest(BRONZE_PREFIX) == key
    assert collect_rows(read_bronze(store, [key]).select("run_ts").distinct()) == [
        (RUNS[2],)
    ]
    assert collect_rows(build_bronze_inventory(store)) == [
        (key, len(latest_rows), 0, len(latest_rows) - 1, True)
    ]
    assert_matches_sql(
        refresh_layers(store, catalog_pages).facts, LATEST_FACTS_SQL, odd_dir
    )


def test_single_file_silver_snapshot_allows_pandas_index_column(store):
    key = f"silver_{bronze_key(RUNS[3])}"
    columns = {
        "Posicao": "1",
        "Artista": ["Cy", "Ana", "Cy"],
        "Album": "X",
        "Ano": "1951",
        "Entrada_Parada": "US 1",
    }
    upload_snapshot(store, key, pd.DataFrame(columns, index=[0, 2, 7]))
    assert_same_rows(
        gold.artist_dimension(read_silver(store, [key])), [(1, "Cy"), (2, "Ana")]
    )
