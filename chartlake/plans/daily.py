"""The daily pipeline: build bronze, silver and gold in order, storing and then serving each layer.

Layers exchange data only through the snapshot store. Each completed task is checkpointed there with its input, and
every write is idempotent. A run that was interrupted, or whose crawl was repaired, can simply be restarted.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chartlake.functions.naming import RUN_TIMESTAMP_FORMAT, gold_keys, run_label
from chartlake.functions.times import timestamp_ntz_literal
from chartlake.lake import Lake, open_lake
from chartlake.operators.fingerprints import checksum
from chartlake.operators.reshape import union_batches
from chartlake.plans.bronze import land_crawls, serve_bronze, write_bronze
from chartlake.plans.catalog import Catalog
from chartlake.plans.crawl_records import Crawl, Landing, list_crawls
from chartlake.plans.gold import FLAT_COLUMNS, serve_gold, write_gold
from chartlake.plans.silver import publish_silver
from chartlake.runtime import run_concurrently, create_small_table
from chartlake.serving.tables import ALBUMS_BRONZE, ALBUMS_SILVER, ALL_TABLES, FACTS
from chartlake.settings import Settings
from chartlake.sources.layers import is_published, read_bronze, read_silver
from chartlake.sources.tables import (
    get_latest_run_time,
    filter_by_run,
    filter_by_runs,
    read_table,
    require_newest_run_time,
    list_run_times,
)
from chartlake.star import Star

log = logging.getLogger(__name__)

_CRAWL_BATCH_SIZE = 4


class RunStopped(BaseException):
    """Aborts a run as if the process were killed: the current task is neither retried nor checkpointed."""


@dataclass(frozen=True)
class RunReport:
    """A daily run's result: each published table's snapshot key and rejected row count, and any failure reason."""

    landing: Landing
    keys: dict[str, str]
    set_aside_rows: dict[str, int]
    failure: str | None = None


@dataclass(frozen=True)
class DailyRun:
    """One run of the daily pipeline. `on_served` is called with each serving table's name right after it is loaded.

    If the catalogue request ends in a connection error, the star schema falls back to an earlier catalogue. With
    `needs_catalog`, the run stops before the gold layer instead.
    """

    lake: Lake
    run_time: datetime
    on_served: Callable[[str], None] = lambda table_name: None
    retries: int = 1
    trim_tokens: bool = False
    match_year: bool = False
    needs_catalog: bool = False

    def from_pages(self, album_pages: DataFrame, catalog_pages: DataFrame) -> RunReport:
        """Run the pipeline from the latest crawl at or before `run_time` that passes strict ingestion checks."""
        eligible_pages = album_pages.filter(
            col("run_ts") <= timestamp_ntz_literal(self.run_time)
        )
        return self._run(
            self._attempt("bronze", partial(self._land_newest_crawl, eligible_pages)),
            catalog_pages,
        )

    def from_rows(self, bronze: DataFrame, catalog_pages: DataFrame) -> RunReport:
        """Run the pipeline from the album rows scraped at `run_time`."""
        rows = filter_by_run(bronze, self.run_time)
        self._task(
            "bronze",
            rows.agg(checksum(rows.columns)).first()[0],
            partial(self._land_rows, rows),
        )
        return self._run(
            Landing([self.run_time], failed_runs=[], skipped_pages=0), catalog_pages
        )

    def _run(self, landing: Landing, catalog_pages: DataFrame) -> RunReport:
        if not landing.runs:
            return self._report(landing, {}, "no crawl can land")
        store, [bronze_key] = self.lake.store, landing.keys
        source = [self._version(bronze_key), landing.runs, self.trim_tokens]
        silver_key, catalog = run_concurrently(
            store.spark,
            partial(self._task, "silver", source, partial(self._refine, landing)),
            partial(Catalog.newest, catalog_pages),
        )
        snapshot_keys = {ALBUMS_BRONZE.name: bronze_key, ALBUMS_SILVER.name: silver_key}
        if self.needs_catalog and catalog.failed:
            return self._report(
                landing,
                snapshot_keys,
                "the catalogue request ended in a connection error",
            )

        source = [self._version(silver_key), catalog.fingerprint(), self.match_year]
        build = partial(
            write_gold,
            store,
            read_silver(store, [silver_key]),
            catalog,
            self.run_time,
            self.match_year,
        )
        gold_snapshot_keys = self._task(
            "gold",
            source,
            build,
            redo=not is_published(store, gold_keys(self.run_time)),
        )
        serve = partial(
            serve_gold, self.lake, gold_snapshot_keys, self.run_time, self.on_served
        )
        is_stale = (self.lake.target.served_run(FACTS) or datetime.min) < self.run_time
        self._task(
            "gold_serving",
            [source, self._version(gold_snapshot_keys[FACTS.name])],
            serve,
            redo=is_stale,
        )
        Star.newest(store).create_views()
        return self._report(landing, snapshot_keys | gold_snapshot_keys)

    def _land_newest_crawl(self, pages: DataFrame) -> Landing:
        """Try crawls from latest to oldest until one lands, so that older ones are never parsed."""
        failed_runs, skipped_pages = [], 0
        for crawls in _batch_crawls_latest_first(pages):
            landing = land_crawls(self.lake, pages, crawls)
            failed_runs += landing.failed_runs
            skipped_pages += landing.skipped_pages
            if landing.runs:
                self.on_served(ALBUMS_BRONZE.name)
                return Landing(landing.runs, failed_runs, skipped_pages)
        return Landing([], failed_runs, skipped_pages)

    def _land_rows(self, rows: DataFrame) -> None:
        snapshot_keys = write_bronze(self.lake.store, rows, [self.run_time])
        serve_bronze(
            self.lake, read_bronze(self.lake.store, snapshot_keys), [self.run_time]
        )
        self.on_served(ALBUMS_BRONZE.name)

    def _refine(self, landing: Landing) -> str:
        key = publish_silver(
            self.lake, landing.rows(self.lake.store), landing.runs[0], self.trim_tokens
        )
        self.on_served(ALBUMS_SILVER.name)
        return key

    def _version(self, key: str) -> dict[str, datetime]:
        return self.lake.store.finished(key)

    def _task(
        self, name: str, source: Any, task_fn: Callable[[], Any], redo: bool = False
    ) -> Any:
        """Run `task_fn` if `redo` is set or this run has no checkpoint for `source`. Return the recorded result."""
        folder = self.lake.store.folder
        checkpoint_path = f"runs/{self.run_time:{RUN_TIMESTAMP_FORMAT}}/{name}.json"
        checkpoint = folder.read_record(checkpoint_path)
        source = json.dumps([self.run_time, source], default=str)
        if redo or not checkpoint or checkpoint["source"] != source:
            folder.write_json(checkpoint_path, None)
            checkpoint = {"source": source, "outcome": self._attempt(name, task_fn)}
            folder.write_json(checkpoint_path, checkpoint)
        return checkpoint["outcome"]

    def _attempt(self, name: str, task_fn: Callable[[], Any]) -> Any:
        for _ in range(self.retries):
            try:
                return task_fn()
            except Exception:
                log.warning("Task %s failed and is tried again.", name, exc_info=True)
        return task_fn()

    def _report(
        self,
        landing: Landing,
        snapshot_keys: dict[str, str],
        failure: str | None = None,
    ) -> RunReport:
        rejected_counts = {
            table.name: self.lake.serving.rows_set_aside(
                table, self.run_time if table.primary_key else landing.runs[0]
            )
            for table in ALL_TABLES
            if table.name in snapshot_keys
        }
        report = RunReport(landing, snapshot_keys, rejected_counts, failure)
        self.lake.store.folder.write_json(
            f"reports/daily/{run_label(self.run_time)}.json", asdict(report)
        )
        if failure:
            log.error(
                "The run of %s leaves the served star as it is, because %s.",
                self.run_time,
                failure,
            )
        else:
            log.info("The run of %s is complete: %s", self.run_time, report)
        return report


def get_row_counts(lake: Lake, snapshot_keys: dict[str, str]) -> DataFrame:
    """Return the snapshot and serving table row counts for each table in a run."""
    snapshots = {
        ALBUMS_BRONZE.name: read_bronze(
            lake.store, [snapshot_keys[ALBUMS_BRONZE.name]]
        ),
        ALBUMS_SILVER.name: read_silver(
            lake.store, [snapshot_keys[ALBUMS_SILVER.name]]
        ),
        **Star.stored(lake.store, snapshot_keys).tables(),
    }
    serving_tables = {table.name: lake.target.read(table) for table in ALL_TABLES}
    counts = create_small_table(
        lake.store.spark,
        snapshot_keys.items(),
        "table_name string, snapshot_key string",
    )
    for column, tables in (
        ("snapshot_rows", snapshots),
        ("served_rows", serving_tables),
    ):
        rows = union_batches(
            {name: table.select() for name, table in tables.items()}, "table_name"
        )
        counts = counts.join(
            rows.groupBy("table_name").agg(count("*").alias(column)),
            "table_name",
            "left",
        )
    return counts.fillna(0)


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Run the pipeline from fetched pages to the served star schema. Return the stored facts with their dimensions."""
    settings = settings or Settings.from_session(spark)
    album_pages, catalog_pages = (
        read_table(spark, data_dir, name) for name in ("album_pages", "catalog_pages")
    )
    if settings.run_time:
        catalog_pages = catalog_pages.filter(
            col("run_ts") <= timestamp_ntz_literal(settings.run_time)
        )
    run_time = settings.run_time or get_latest_run_time(album_pages)
    lake = open_lake(spark, settings)
    run = DailyRun(
        lake, run_time, trim_tokens=settings.trim_tokens, match_year=settings.match_year
    )
    snapshot_keys = run.from_pages(album_pages, catalog_pages).keys if run_time else {}
    star = (
        Star.stored(lake.store, snapshot_keys) if snapshot_keys else Star.empty(spark)
    )
    return star.album_entries().select(*FLAT_COLUMNS)


def daily_run_resume(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Simulate crash recovery: publish the latest bronze run, restarting at the two worst-case failure points.

    Return each table's row counts, which match those of an uninterrupted run.
    """
    bronze, catalog_pages = (
        read_table(spark, data_dir, name) for name in ("bronze_rows", "catalog_pages")
    )
    lake = open_lake(spark, settings)
    return get_row_counts(lake, simulate_recovery(lake, bronze, catalog_pages).keys)


def simulate_recovery(
    lake: Lake, bronze: DataFrame, catalog_pages: DataFrame
) -> RunReport:
    """Process the latest bronze run in three attempts that share state only through the store.

    The first stops after appending to the silver serving table, before the task is checkpointed. The second stops
    after replacing two of the five gold tables. Readers don't see those until the other three are also replaced.
    """
    run_time = require_newest_run_time(bronze, "bronze")
    sequential_lake = replace(lake, tables_at_once=1)
    for last_table in (ALBUMS_SILVER.name, "dim_album"):
        with suppress(RunStopped):
            DailyRun(sequential_lake, run_time, stop_after(last_table)).from_rows(
                bronze, catalog_pages
            )
    return DailyRun(lake, run_time).from_rows(bronze, catalog_pages)


def stop_after(last_table: str) -> Callable[[str], None]:
    """Return an `on_served` listener that stops the run as soon as `last_table` has been served."""

    def listener(table: str) -> None:
        if table == last_table:
            raise RunStopped(f"Stopped after serving {table}.")

    return listener


def _batch_crawls_latest_first(pages: DataFrame) -> Iterator[list[Crawl]]:
    """Yield batches of crawls, latest first. Only a batch's last crawl can land; the rest have a fatal fetch."""
    run_times = list_run_times(pages)[::-1]
    for start in range(0, len(run_times), _CRAWL_BATCH_SIZE):
        crawls = list_crawls(
            filter_by_runs(pages, run_times[start : start + _CRAWL_BATCH_SIZE])
        )
        while crawls:
            batch = [crawls.pop()]
            while crawls and batch[-1].fatal_pages:
                batch.append(crawls.pop())
            yield batch
