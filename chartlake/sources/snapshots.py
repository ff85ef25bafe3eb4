"""Parquet snapshots stored by key under a root directory.

Spark writes a snapshot as a directory, which is complete only once its `_SUCCESS` marker exists. Single-node
tools upload a single file using the same key format. These uploads are atomic and need no marker.
"""

import itertools
import time
from collections.abc import Sequence
from datetime import datetime
from typing import Any
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, substring_index, when
from pyspark.sql.types import StructType

from chartlake.functions.naming import EXTENSION, extract_run_timestamp
from chartlake.runtime import create_small_table
from chartlake.sources.folders import Folder

LISTING_SCHEMA = "object_key string, bucket_name string, modified_at timestamp_ntz, size_bytes bigint"

_SUCCESS_MARKER = "_SUCCESS"
_METADATA_FILE = "_note.json"
_WRITE_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class InputNotFoundError(LookupError):
    """Raised when a required input table, run or snapshot does not exist."""


def source_key() -> Column:
    """Return each row's source snapshot key, derived from the input file path."""
    path_suffix = substring_index(input_file_name(), "/", -2)
    parent_dir = substring_index(path_suffix, "/", 1)
    file_name = substring_index(path_suffix, "/", -1)
    return when(file_name.startswith("part-"), parent_dir).otherwise(file_name)


class SnapshotStore:
    """Reads and writes snapshots under a root directory. Writing to a key overwrites only that snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def under(self, name: str) -> "SnapshotStore":
        """Return a separate store in a subdirectory, e.g. for reports, quarantined rows or table versions."""
        return SnapshotStore(self.spark, self.folder.path(name))

    def under_new(self, name: str) -> "SnapshotStore":
        """Return a store in the next unused numbered subdirectory of `name`, so output can be reused as input."""
        candidate_dirs = (f"{name}/{number:06d}" for number in itertools.count(1))
        return self.under(
            next(subdir for subdir in candidate_dirs if not self.folder.exists(subdir))
        )

    def write(self, df: DataFrame, key: str, mark_complete: bool = True) -> DataFrame:
        """Write `df` as a snapshot and read it back. If `mark_complete` is false, it is unlisted until `finish`."""
        if self.folder.exists(key) and self._is_read_by(df, key):
            raise ValueError(
                f"{self.folder.path(key)} cannot be replaced by rows that are read from it."
            )
        df.write.option(_WRITE_SUCCESS_MARKER_KEY, mark_complete).parquet(
            self.folder.path(key), mode="overwrite"
        )
        return self.read([key], df.schema)

    def finish(self, key: str) -> datetime:
        """Add the `_SUCCESS` marker to a fully written snapshot and return the marker's modification time."""
        self.folder.touch(f"{key}/{_SUCCESS_MARKER}")
        return self.folder.modified_at(f"{key}/{_SUCCESS_MARKER}")

    def write_note(self, key: str, metadata: Any) -> None:
        """Write a small metadata file for a completed snapshot. Overwriting the snapshot deletes it."""
        self.folder.write_json(f"{key}/{_METADATA_FILE}", metadata)

    def read_note(self, key: str) -> Any:
        return (
            None
            if self.folder.is_file(key)
            else self.folder.read_record(f"{key}/{_METADATA_FILE}")
        )

    def next_version(self) -> str:
        """Return the key after the latest completed version. The store must hold versions of a single table."""
        return f"{int(max(self.finished(), default=0)) + 1:08d}"

    def read_last_version(self, schema: StructType | str) -> DataFrame:
        """Read the completed version with the highest key in a single-table store, or an empty DataFrame if none."""
        return self.read(list(self.finished())[-1:], schema)

    def write_each(
        self,
        df: DataFrame,
        key_col: Column,
        keys: Sequence[str],
        columns: Sequence[str] = ("*",),
    ) -> None:
        """Publish one snapshot of `columns` per key, in the given order, from a single pass over `df`.

        Every row's `key_col` must be in `keys`, which may only contain ASCII letters, digits and `_.-=`. Keys
        with no rows produce empty snapshots.
        """
        output_df = df.select(*columns)
        if len(keys) <= 1:
            for key in keys:
                self.write(output_df, key)
            return
        with self.folder.staging() as staging_dir:
            keyed_df = df.select(*columns, key_col.alias("snapshot"))
            keyed_df.write.parquet(
                self.folder.path(staging_dir), partitionBy="snapshot"
            )
            previous_ts = datetime.min
            for key in keys:
                partition_dir = f"{staging_dir}/snapshot={quote(key)}"
                if not self.folder.exists(partition_dir):
                    self.write(output_df.limit(0), key)
                elif self.folder.exists(key):
                    self.write(self.read([partition_dir], output_df.schema), key)
                else:
                    self.folder.rename(partition_dir, key)
                previous_ts = self._finish_after(key, previous_ts)

    def read(self, keys: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the given snapshots. Columns not in `schema` are ignored, and missing columns are null."""
        if not keys:
            return create_small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.folder.path, keys))

    def read_runs(self, keys: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read snapshots of a layer that has `row_id` and `run_ts` columns.

        Single-file snapshots lack both, so they are derived from the row index and the file name's timestamp.
        """
        file_keys = [key for key in keys if self.folder.is_file(key)]
        df = self.read([key for key in keys if key not in file_keys], schema)
        if not file_keys:
            return df
        derived_cols = {
            "row_id": col("_metadata.row_index"),
            "run_ts": extract_run_timestamp("_metadata.file_name"),
        }
        return df.union(self.read(file_keys, schema).withColumns(derived_cols))

    def finished(self, prefix: str = "") -> dict[str, datetime]:
        """Map completed snapshot keys that start with `prefix` to their modification times, sorted by key."""
        snapshots = self.folder.marked_folders(
            prefix, _SUCCESS_MARKER
        ) | self.folder.files(prefix, EXTENSION)
        return dict(sorted(snapshots.items()))

    def require_finished(self, prefix: str) -> dict[str, datetime]:
        """Like `finished`, but raise `InputNotFoundError` if no snapshot matches."""
        snapshots = self.finished(prefix)
        if not snapshots:
            raise InputNotFoundError(
                f"No finished snapshot in {self.folder.uri} starts with '{prefix}'."
            )
        return snapshots

    def newest(self, prefix: str) -> str:
        """Return the key of the most recently completed snapshot, breaking ties by smallest key."""
        snapshots = self.require_finished(prefix)
        return max(snapshots, key=snapshots.get)

    def listing(self, prefix: str = "") -> DataFrame:
        """Return completed snapshots in the object listing format used by the storage audits."""
        objects = [
            (key, self.folder.uri, modified_at, self.folder.size_bytes(key))
            for key, modified_at in self.finished(prefix).items()
        ]
        return create_small_table(self.spark, objects, LISTING_SCHEMA)

    def _is_read_by(self, df: DataFrame, key: str) -> bool:
        """Return whether `df` reads from the snapshot, in which case an overwrite would delete its input files."""
        snapshot_path = urlsplit(self.folder.full_uri(key)).path + "/"
        return any(
            (unquote(urlsplit(file_uri).path) + "/").startswith(snapshot_path)
            for file_uri in df.inputFiles()
        )

    def _finish_after(self, key: str, previous_ts: datetime) -> datetime:
        """Mark a snapshot complete, retrying to avoid a tie with `previous_ts` on stores with 1-second precision."""
        for delay_seconds in (0, 0.02, 1):
            time.sleep(delay_seconds)
            if (completed_ts := self.finish(key)) > previous_ts:
                break
        return completed_ts
