"""Schemas and readers for the bronze, silver and gold layers in a snapshot store."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from chartlake.functions.naming import EXTENSION, GOLD_TABLES, gold_prefix
from chartlake.sources.site import CHART_LIST_LAYOUT
from chartlake.sources.snapshots import InputNotFoundError, SnapshotStore

# Map the internal names of the text columns to their published names in snapshots.
BRONZE_COLUMN_MAPPING = {
    "posicao": "Posição",
    "artista": "Artista",
    "album": "Álbum",
    "ano": "Ano",
    "entradas_nas_paradas": "Entradas nas Paradas",
}
SILVER_COLUMN_MAPPING = {
    "posicao": "Posicao",
    "artista": "Artista",
    "album": "Album",
    "ano": "Ano",
    "entrada_parada": "Entrada_Parada",
}

GOLD_SCHEMAS = {
    "dim_artista": "artista_id bigint, nome_artista string",
    "dim_album": "album_id bigint, nome_album string, artista_id bigint, artista string, ano_lancamento string",
    "dim_parada": "parada_id bigint, entrada_parada string",
    "charts_data": "chart_id bigint, "
    + ", ".join(f"{field} string" for field in CHART_LIST_LAYOUT.fields),
    "fact_album_parada": "fact_id bigint, album_id bigint, parada_id bigint, posicao string",
}


def read_bronze(store: SnapshotStore, keys: Sequence[str]) -> DataFrame:
    """Read bronze snapshots, including source page and row lineage where available.

    `row_id` preserves the scrape order within a run, which drives downstream deduplication and ID assignment.
    """
    return _read_layer(
        store,
        keys,
        BRONZE_COLUMN_MAPPING,
        "page_year int, page_no bigint, row_no int, origin string",
    )


def read_silver(store: SnapshotStore, keys: Sequence[str]) -> DataFrame:
    """Read silver snapshots, including bronze row and token lineage where available.

    `row_id` is the silver row order within a run.
    """
    return _read_layer(
        store, keys, SILVER_COLUMN_MAPPING, "source_row_id bigint, token_no int"
    )


def read_gold(store: SnapshotStore, keys: Mapping[str, str], table: str) -> DataFrame:
    """Read one table from the gold snapshot set identified by `keys`."""
    return store.read([keys[table]], GOLD_SCHEMAS[table])


@contextmanager
def gold_publication(store: SnapshotStore, keys: Mapping[str, str]) -> Iterator[None]:
    """Mark a gold snapshot set as unpublished while it is written, then publish it only on success."""
    store.folder.write_json(_publish_marker_path(keys), False)
    yield
    store.folder.write_json(_publish_marker_path(keys), True)


def is_published(store: SnapshotStore, keys: Mapping[str, str]) -> bool:
    """Return whether the five gold snapshots are marked as published or were all uploaded as single files."""
    return bool(store.folder.read_record(_publish_marker_path(keys))) or all(
        map(store.folder.is_file, keys.values())
    )


def get_latest_gold_keys(store: SnapshotStore) -> dict[str, str]:
    """Return the keys of the latest complete, published gold set. IDs are set-specific, so sets are never mixed."""
    prefixes = {table: gold_prefix(table) for table in GOLD_TABLES}
    suffix_sets = [
        {key.removeprefix(prefix) for key in store.finished(prefix)}
        for prefix in prefixes.values()
    ]
    for suffix in sorted(set.intersection(*suffix_sets), reverse=True):
        keys = {table: prefix + suffix for table, prefix in prefixes.items()}
        if is_published(store, keys):
            return keys
    raise InputNotFoundError(
        f"There is no complete set of gold snapshots in {store.folder.uri}."
    )


def _publish_marker_path(keys: Mapping[str, str]) -> str:
    timestamp = (
        keys[GOLD_TABLES[0]]
        .removeprefix(gold_prefix(GOLD_TABLES[0]))
        .removesuffix(EXTENSION)
    )
    return f"published/{timestamp}.json"


def _read_layer(
    store: SnapshotStore,
    keys: Sequence[str],
    col_map: Mapping[str, str],
    lineage_ddl: str,
) -> DataFrame:
    text_ddl = ", ".join(f"`{published}` string" for published in col_map.values())
    snapshot_df = store.read_runs(
        keys, f"{text_ddl}, row_id bigint, run_ts timestamp_ntz, {lineage_ddl}"
    )
    return snapshot_df.withColumnsRenamed(
        {published: internal for internal, published in col_map.items()}
    )
