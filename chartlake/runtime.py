"""Helpers for materializing intermediate results in shared storage and running Spark jobs concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Materializer = Callable[[DataFrame], DataFrame]

_shared_folder_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and urlsplit(configured_dir).path.rstrip("/") + "/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_scratch(df: DataFrame) -> DataFrame:
    """Write `df` to scratch Parquet and read it back. Prefer this to `materialize` for join inputs.

    Parquet files give Spark an actual size for broadcast join decisions. A checkpoint only inherits the
    plan's size estimate, which is inflated by every join.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, "scratch"))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `write_scratch` whose tables are deleted when the context exits.

    Each table's shuffle files are cleaned up as soon as it is written, so a multi-step job only needs enough
    local disk for its largest step.
    """
    shared_folder = Folder(spark, get_shared_folder(spark))
    with shared_folder.staging() as staging_dir:

        def write_temp_table(df: DataFrame) -> DataFrame:
            with session_options(spark, _SHUFFLE_CLEANUP_CONF):
                return _write_and_read(
                    df, shared_folder.path(f"{staging_dir}/{uuid.uuid4().hex}")
                )

        yield write_temp_table


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches sent to Python to about `max_bytes`, unless a limit is already configured.

    Spark's default is tuned for narrow rows. The option is not restored because it is read at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(max_bytes))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics available to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
