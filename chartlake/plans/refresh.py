"""Refresh the silver and gold layers from bronze snapshots written to the store by another process."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.functions.naming import (
    BRONZE_PREFIX,
    gold_keys,
    parse_run_timestamp,
    silver_key,
)
from chartlake.lake import open_store
from chartlake.plans.catalog import Catalog
from chartlake.plans.gold import write_gold
from chartlake.plans.silver import write_silver
from chartlake.settings import Settings
from chartlake.sources.layers import is_published, read_bronze, read_silver
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import read_table
from chartlake.star import Star


def refresh_layers(
    store: SnapshotStore,
    catalog_pages: DataFrame,
    trim_tokens: bool = False,
    match_year: bool = False,
) -> Star:
    """Rebuild any layer that is missing or older than its source for the latest completed bronze run.

    The run is selected by run timestamp, so a late-arriving older snapshot does not roll back the star schema.
    """
    bronze_snapshot_key = max(store.require_finished(BRONZE_PREFIX))
    silver_snapshot_key = silver_key(bronze_snapshot_key)
    run_ts = parse_run_timestamp(bronze_snapshot_key)
    if _any_stale(store, [silver_snapshot_key], source=bronze_snapshot_key):
        write_silver(
            store,
            read_bronze(store, [bronze_snapshot_key]),
            [bronze_snapshot_key],
            trim_tokens,
        )
    gold_snapshot_keys = gold_keys(run_ts)
    if not is_published(store, gold_snapshot_keys) or _any_stale(
        store, gold_snapshot_keys.values(), source=silver_snapshot_key
    ):
        write_gold(
            store,
            read_silver(store, [silver_snapshot_key]),
            Catalog.newest(catalog_pages),
            run_ts,
            match_year,
        )
    return Star.stored(store, gold_snapshot_keys)


def refresh_new_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Rebuild silver and gold if the store has a new bronze snapshot. Return the current fact table."""
    settings = settings or Settings.from_session(spark)
    catalog_pages = read_table(spark, data_dir, "catalog_pages")
    return refresh_layers(
        open_store(spark, settings),
        catalog_pages,
        settings.trim_tokens,
        settings.match_year,
    ).facts


def _any_stale(store: SnapshotStore, keys: Iterable[str], source: str) -> bool:
    write_times = store.finished()
    return any(write_times.get(key, datetime.min) < write_times[source] for key in keys)
