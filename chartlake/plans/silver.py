"""Silver layer: one row per album and chart entry."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, monotonically_increasing_id

from chartlake.functions.naming import (
    SILVER_PREFIX,
    bronze_key,
    silver_key,
    snapshot_key,
)
from chartlake.lake import Lake, open_lake, open_store
from chartlake.operators.dedup import keep_first
from chartlake.operators.reshape import explode_delimited
from chartlake.serving.tables import ALBUMS_SILVER
from chartlake.settings import Settings
from chartlake.sources.layers import SILVER_COLUMN_MAPPING, read_silver
from chartlake.sources.snapshots import SnapshotStore, source_key
from chartlake.sources.tables import (
    ALBUM_KEY,
    filter_by_run,
    read_latest_run,
    read_table,
    require_newest_run_time,
    list_run_times,
)

TEXTS = tuple(SILVER_COLUMN_MAPPING)
ENTRY_KEY = (*ALBUM_KEY, "entrada_parada")


def explode_entry_tokens(bronze: DataFrame, trim_tokens: bool = False) -> DataFrame:
    """Explode each chart entry list into one row per token, keeping duplicates."""
    entry_lists = bronze.select(
        "row_id", "run_ts", "posicao", *ALBUM_KEY, "entradas_nas_paradas"
    )
    return explode_delimited(
        entry_lists, "entradas_nas_paradas", "entrada_parada", trim_tokens=trim_tokens
    )


def normalize(bronze: DataFrame, trim_tokens: bool = False) -> DataFrame:
    """Return the distinct (album, token) pairs per run, with their count in `occurrences`.

    The position comes from the first occurrence, so an album listed on two pages keeps its first rank for the
    entries they share. Unless `trim_tokens` is set, 'UK 2' and ' UK 2' are different entries.
    """
    tokens = explode_entry_tokens(bronze, trim_tokens).withColumnRenamed(
        "row_id", "source_row_id"
    )
    return keep_first(
        tokens,
        ["run_ts", *ENTRY_KEY],
        ["source_row_id", "token_no"],
        occurrences=count("*"),
    )


def write_silver(
    store: SnapshotStore,
    bronze: DataFrame,
    source_keys: Sequence[str],
    trim_tokens: bool = False,
) -> list[str]:
    """Publish silver snapshots for the given bronze snapshots, overwriting output from earlier attempts.

    Gold assigns surrogate keys in `row_id` order. That ID is generated as the sorted album rows are exploded, so the
    much larger set of token rows is shuffled only once.
    """
    tokens = explode_entry_tokens(bronze.orderBy("row_id", "run_ts"), trim_tokens)
    numbered = tokens.withColumns(
        {"source_row_id": col("row_id"), "row_id": monotonically_increasing_id()}
    )
    deduplicated = keep_first(numbered, ["run_ts", *ENTRY_KEY], ["row_id"])
    silver = deduplicated.select(
        *TEXTS, "row_id", "run_ts", "source_row_id", "token_no"
    )
    keys = [silver_key(key) for key in source_keys]
    store.write_each(
        silver.withColumnsRenamed(SILVER_COLUMN_MAPPING),
        snapshot_key(SILVER_PREFIX, "run_ts"),
        keys,
    )
    return keys


def serve_silver(lake: Lake, silver: DataFrame, runs: Sequence[datetime] = ()) -> None:
    """Append each run to `albums_silver`, preserving nulls. `runs` may include runs with no rows."""
    lake.serving.append_runs(
        ALBUMS_SILVER,
        silver.select("run_ts", *TEXTS).withColumnsRenamed(SILVER_COLUMN_MAPPING),
        runs,
    )


def publish_silver(
    lake: Lake, bronze: DataFrame, run_ts: datetime, trim_tokens: bool = False
) -> str:
    """Write the silver snapshot for one bronze run, load it into the serving table and return its key."""
    [key] = write_silver(
        lake.store, filter_by_run(bronze, run_ts), [bronze_key(run_ts)], trim_tokens
    )
    serve_silver(lake, read_silver(lake.store, [key]), [run_ts])
    return key


def silver_normalize_job(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and serve silver for the latest bronze run. Return the rows as stored."""
    settings = settings or Settings.from_session(spark)
    bronze = read_table(spark, data_dir, "bronze_rows")
    run_ts = require_newest_run_time(bronze, "bronze")
    lake = open_lake(spark, settings)
    key = publish_silver(lake, bronze, run_ts, settings.trim_tokens)
    return read_silver(lake.store, [key]).select(*TEXTS, "source_row_id", "token_no")


def silver_backfill(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Rebuild the silver snapshot of every bronze run in one pass. The backfill is idempotent."""
    settings = settings or Settings.from_session(spark)
    store = open_store(spark, settings)
    bronze = read_table(spark, data_dir, "bronze_rows")
    source_keys = sorted({bronze_key(run_ts) for run_ts in list_run_times(bronze)})
    keys = write_silver(store, bronze, source_keys, settings.trim_tokens)
    return read_silver(store, keys).select(
        "run_ts", source_key().alias("snapshot_key"), *TEXTS
    )


def silver_trimmed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver for the latest run, trimming tokens so they match regardless of their position in the list."""
    return normalize(
        read_latest_run(spark, data_dir, "bronze_rows"), trim_tokens=True
    ).select(*TEXTS, "occurrences")


def explode_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the bronze history with its parent row's columns, before deduplication."""
    return explode_entry_tokens(read_table(spark, data_dir, "bronze_rows")).select(
        "row_id", "token_no", "run_ts", *TEXTS
    )
