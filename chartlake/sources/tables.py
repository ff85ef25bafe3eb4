"""Input tables, stored at `<data_dir>/<name>.parquet` as a file or a directory optionally partitioned by `run_ts`.

`data_dir` can also be a snapshot store root, in which case all tables except the page tables fall back to snapshots.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chartlake.functions.naming import BRONZE_PREFIX, SILVER_PREFIX
from chartlake.functions.times import timestamp_ntz_literal
from chartlake.runtime import create_small_table
from chartlake.sources.layers import (
    GOLD_SCHEMAS,
    get_latest_gold_keys,
    read_bronze,
    read_gold,
    read_silver,
)
from chartlake.sources.snapshots import (
    LISTING_SCHEMA,
    InputNotFoundError,
    SnapshotStore,
)

_RESPONSE_SCHEMA = (
    "url string, fetched_at timestamp_ntz, status int, error string, html string"
)
_ALBUM_SCHEMA = "posicao string, artista string, album string, ano string"

SCHEMAS = {
    "album_pages": f"fetch_id bigint, run_ts timestamp_ntz, page_year int, page_no bigint, {_RESPONSE_SCHEMA}",
    "catalog_pages": f"fetch_id bigint, run_ts timestamp_ntz, {_RESPONSE_SCHEMA}",
    "bronze_rows": f"row_id bigint, run_ts timestamp_ntz, page_year int, {_ALBUM_SCHEMA}, entradas_nas_paradas string",
    "silver_rows": f"row_id bigint, run_ts timestamp_ntz, {_ALBUM_SCHEMA}, entrada_parada string",
    "served_artists": GOLD_SCHEMAS["dim_artista"],
    "served_albums": GOLD_SCHEMAS["dim_album"],
    "served_facts": GOLD_SCHEMAS["fact_album_parada"],
    "served_entries": GOLD_SCHEMAS["dim_parada"],
    "served_charts": (
        "chart_id bigint, chart_name string, period_covered string, max_pos string, num_entries string, "
        "chart_region string, chart_type string, description string"
    ),
    "bucket_objects": LISTING_SCHEMA,
}
_SERVED_TO_GOLD_TABLE = {
    "served_artists": "dim_artista",
    "served_albums": "dim_album",
    "served_facts": "fact_album_parada",
    "served_entries": "dim_parada",
    "served_charts": "charts_data",
}

# Natural key of an album in bronze and silver. All three columns are raw, nullable strings.
ALBUM_KEY = ("artista", "album", "ano")


def column_names(table: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[table]).names


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which skips schema inference and preserves an empty table's columns."""
    store = SnapshotStore(spark, data_dir)
    if store.folder.exists(f"{name}.parquet"):
        return store.read([f"{name}.parquet"], SCHEMAS[name])
    try:
        return _read_from_snapshots(store, name)
    except InputNotFoundError as exc:
        raise InputNotFoundError(
            f"There is no {name}.parquet in {data_dir}. {exc}"
        ) from None


def list_run_times(rows: DataFrame) -> list[datetime]:
    """Collect distinct run timestamps, oldest first. The result scales with the number of runs, not data volume."""
    return sorted(run.run_ts for run in rows.select("run_ts").distinct().collect())


def build_run_calendar(rows: DataFrame) -> DataFrame:
    """Return one row per `run_ts` with a 0-based `run_no` and the `next_run` timestamp (null for the latest run)."""
    run_times = list_run_times(rows)
    calendar = zip(range(len(run_times)), run_times, [*run_times[1:], None])
    return create_small_table(
        rows.sparkSession,
        calendar,
        "run_no int, run_ts timestamp_ntz, next_run timestamp_ntz",
    )


def get_latest_run_time(rows: DataFrame) -> datetime | None:
    """Return the latest `run_ts`, or None if the table is empty."""
    return rows.agg(F.max("run_ts")).first()[0]


def require_newest_run_time(rows: DataFrame, layer: str) -> datetime:
    """Like `get_latest_run_time`, but raise `InputNotFoundError` if the table is empty."""
    run_ts = get_latest_run_time(rows)
    if run_ts is None:
        raise InputNotFoundError(f"There is no {layer} run to read.")
    return run_ts


def filter_by_run(rows: DataFrame, run_ts: datetime | None) -> DataFrame:
    """Filter to a single run. Comparing against a literal enables partition pruning."""
    return rows.filter(col("run_ts") == timestamp_ntz_literal(run_ts))


def filter_by_runs(rows: DataFrame, run_times: Iterable[datetime | None]) -> DataFrame:
    """Filter to rows whose `run_ts` is in `run_times`."""
    return rows.filter(
        col("run_ts").isin([timestamp_ntz_literal(run_ts) for run_ts in run_times])
    )


def read_latest_run(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the rows with the table's latest `run_ts`."""
    df = read_table(spark, data_dir, name)
    return filter_by_run(df, get_latest_run_time(df))


def _read_from_snapshots(store: SnapshotStore, name: str) -> DataFrame:
    if name in _SERVED_TO_GOLD_TABLE:
        return read_gold(
            store, get_latest_gold_keys(store), _SERVED_TO_GOLD_TABLE[name]
        ).toDF(*column_names(name))
    if name == "bronze_rows":
        return read_bronze(store, list(store.require_finished(BRONZE_PREFIX))).select(
            column_names(name)
        )
    if name == "silver_rows":
        return read_silver(store, list(store.require_finished(SILVER_PREFIX))).select(
            column_names(name)
        )
    if name == "bucket_objects" and store.finished():
        return store.listing()
    raise InputNotFoundError("No snapshots stand in for it.")
