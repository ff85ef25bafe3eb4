"""Output destinations for jobs: snapshots, serving tables, reports and quarantines."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from chartlake.runtime import new_scratch_path, is_local
from chartlake.serving.jdbc import JdbcTarget, in_process_database
from chartlake.serving.loader import Loader
from chartlake.serving.parquet import ParquetTarget
from chartlake.serving.tables import STAR_TABLES, Target
from chartlake.settings import Settings
from chartlake.sources.snapshots import SnapshotStore


@dataclass(frozen=True)
class Lake:
    """A snapshot store, a serving target, and the `Loader` options used to load the serving tables."""

    store: SnapshotStore
    target: Target
    integer_type: str = "int"
    tables_at_once: int = 1

    @property
    def serving(self) -> Loader:
        return Loader(
            self.target,
            self.store.under("set_aside"),
            self.integer_type,
            self.tables_at_once,
        )


def open_store(spark: SparkSession, settings: Settings | None = None) -> SnapshotStore:
    """Open the snapshot store at the configured root, defaulting to a new one in the shared scratch directory."""
    settings = settings or Settings.from_session(spark)
    return SnapshotStore(spark, settings.root or new_scratch_path(spark, "lake"))


def open_lake(spark: SparkSession, settings: Settings | None = None) -> Lake:
    """Open the lake with the configured serving target, defaulting to Parquet tables in the snapshot store.

    The Parquet target is for star schemas too large for a database or for 32-bit IDs. It loads all star schema tables
    concurrently, whereas a database target loads one at a time to stay within its connection limit.
    """
    settings = settings or Settings.from_session(spark)
    store = open_store(spark, settings)
    url = settings.serving_url or store.folder.path("serving")
    if url.startswith("jdbc:"):
        receipt_store = store.under("receipts")
        return Lake(
            store,
            JdbcTarget(
                receipt_store,
                url,
                settings.serving_properties,
                settings.serving_connections,
            ),
        )
    target = ParquetTarget(spark, url, settings.serving_database)
    return Lake(store, target, integer_type="bigint", tables_at_once=len(STAR_TABLES))


@contextmanager
def open_database_lake(
    spark: SparkSession, settings: Settings | None = None
) -> Iterator[Lake]:
    """Open the lake for a job that loads a SQL database. Unlike `open_lake`, IDs are INT for every target.

    A local trial run uses an in-process database that is shut down when the `with` block exits. A serving URL is
    required on a cluster, where executors cannot reach that database, and with a persistent root, which would
    outlive it.
    """
    settings = settings or Settings.from_session(spark)
    if settings.serving_url:
        yield replace(open_lake(spark, settings), integer_type="int")
        return
    if settings.root or not is_local(spark):
        raise ValueError(
            "This job loads a database. Name it with --serving-url or spark.chartlake.serving.url."
        )
    with in_process_database(spark) as database:
        yield Lake(open_store(spark, settings), database)
