"""Streaming sources and idempotent sinks. Replaying a batch never loses or duplicates rows."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chartlake.lake import open_store
from chartlake.operators.dedup import keep_last
from chartlake.runtime import session_options
from chartlake.settings import Settings
from chartlake.sources.folders import Folder
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import SCHEMAS

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, settings: Settings | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, picking up new files as they are added."""
    settings = settings or Settings.from_session(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    folder = Folder(spark, data_dir)
    table_path = f"{name}.parquet"
    return reader.parquet(
        folder.path(f"{{{table_path}}}" if folder.is_file(table_path) else table_path)
    )


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step of its own, and would shuffle all duplicates of a key to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices.column("place_min").combine_chunks())

    return stream.mapInArrow(deduplicate, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, no matter how late duplicates arrive. Only the keys are stored in state."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


@dataclass(frozen=True)
class StreamJob:
    """Manage a stream's checkpoint and output table. Each sink processes all data since the checkpoint, then stops."""

    store: SnapshotStore
    settings: Settings

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, settings: Settings | None = None
    ) -> "StreamJob":
        settings = settings or Settings.from_session(spark)
        return cls(open_store(spark, settings).under(f"streams/{name}"), settings)

    def append(self, stream: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append with Spark's file sink, whose metadata log ensures exactly-once writes. Return the full table."""
        path = self.store.folder.path("table")
        self._drain(
            stream.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self.store.spark.read.schema(stream.schema).parquet(path)

    def upsert(self, stream: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert each batch's updated rows from a streaming aggregation. Return the full table."""
        table = KeyedTable(self.store.under("table"), keys, stream.schema)
        self._drain(stream.writeStream.outputMode("update").foreachBatch(table.upsert))
        return table.read()

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `handler` at least once per batch. A batch is replayed if the job stopped before committing it."""
        self._drain(stream.writeStream.foreachBatch(handler))

    def _drain(self, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", self.store.folder.path("checkpoint")
        ).trigger(availableNow=True)
        with session_options(self.store.spark, self._state_options()):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _state_options(self) -> dict[str, str]:
        """Return the state store options, fixed on a stream's first run. Each batch commits files per state partition."""
        spark = self.store.spark
        default_partitions = (
            spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        partition_conf = {
            _SHUFFLE_PARTITIONS_KEY: str(
                self.settings.state_partitions or default_partitions
            )
        }
        return (
            partition_conf | _STATE_STORE_CONF
            if self.settings.state_on_disk
            else partition_conf
        )


class KeyedTable:
    """A merge-on-read table stored as a full snapshot plus per-batch deltas. Reads return the latest row per key.

    Write cost scales with the changed rows rather than the table size, and a replayed batch overwrites its own delta.
    """

    def __init__(
        self,
        parts: SnapshotStore,
        keys: Sequence[str],
        schema: StructType,
        compact_after: int = 16,
    ):
        self.parts = parts
        self.keys = keys
        self.columns = schema.names
        self.schema = StructType(list(schema)).add("batch_id", "long")
        self.compact_after = compact_after

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's delta, and compact into a full snapshot once there are over `compact_after` active parts."""
        self.parts.write(
            changes.withColumn("batch_id", lit(batch_id).cast("bigint")),
            f"{batch_id:012d}-changes",
        )
        active_parts = self._live_parts()
        if len(active_parts) > self.compact_after:
            self.parts.write(self._merge(active_parts), f"{batch_id:012d}-full")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merge(self._live_parts()).select(*self.columns)

    def _live_parts(self) -> list[str]:
        parts = list(self.parts.finished())
        latest_full_snapshot = max(
            (part for part in parts if part.endswith("-full")), default=""
        )
        return [part for part in parts if part >= latest_full_snapshot]

    def _merge(self, parts: Sequence[str]) -> DataFrame:
        df = self.parts.read(parts, self.schema)
        return keep_last(df, self.keys, ["batch_id"]) if len(parts) > 1 else df
