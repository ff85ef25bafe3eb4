"""Spark data source for WARC archives, with filter pushdown on record headers."""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.llm.warc_format import (
    Headers,
    resolve_filesystem,
    read_records,
    split_http,
)

# Columns that support filter pushdown, mapped to their WARC header names.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADER_COLUMNS) + (
    ", content_length bigint, headers map<string, string>, file string, http_head string, payload binary"
)
EXTENSIONS = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_NULL_TESTS = (source.IsNull, source.IsNotNull, source.EqualNullSafe)
_BATCH_ROWS, _BATCH_BYTES = 4096, 2**22


def read_warc(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    payloads: bool = True,
) -> DataFrame:
    """Read an archive, or all archives under a directory, as one row per record. An empty directory yields no rows.

    Predicates in `condition` on `HEADER_COLUMNS` or `content_length` are pushed down and evaluated before a record's
    content block is read. If `payloads` is False, no blocks are decoded. Missing headers are null. `payload` holds
    the raw body for HTTP records and the entire block for all others. A corrupt archive fails the job.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    records = spark.read.load(
        path,
        format=WarcDataSource.name(),
        payloads=payloads,
        partitionBytes=spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    # The always-true second filter blocks pushdown of later filters, which makes the DataFrame safe to reuse.
    return records.where(condition).where(spark_partition_id() >= 0)


class WarcDataSource(source.DataSource):
    """WARC data source with options `path`, `payloads` (true), `partitionBytes` (128 MiB) and `minPartitions` (1).

    Spark 4.1 applies the most recently pushed filters to every scan of a loaded Python data source. Reload the
    source for each filter, or use `read_warc`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, to_arrow_schema(schema))


@dataclass
class ArchiveFiles(source.InputPartition):
    paths: list[str]


class WarcReader(source.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: pa.Schema):
        self._location = options["path"]
        self._schema = schema
        self._filters = []
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._partition_bytes = int(options.get("partitionBytes", 2**27))
        self._min_partitions = int(options.get("minPartitions", 1))

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[ArchiveFiles]:
        """Bin-pack files into partitions, largest first.

        Files are never split, because the start of a file is the only guaranteed record boundary.
        """
        files = sorted(
            _list_archives(self._location), key=lambda file: (-file.size, file.path)
        )
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) / self._min_partitions,
        )
        partitions, current_bytes = [ArchiveFiles([])], 0
        for file in files:
            if current_bytes and current_bytes + file.size > target_bytes:
                partitions.append(ArchiveFiles([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in (row for path in partition.paths for row in self._rows(path)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self._location)
        with BufferedReader(filesystem.open_input_file(path), 2**20) as file:
            for headers, block in read_records(
                file, lambda headers: self._payloads and self._passes(headers)
            ):
                if block is not None:
                    is_http = headers.get("content-type", "").startswith(
                        "application/http"
                    )
                    http_head, payload = split_http(block) if is_http else (None, block)
                    yield {
                        **_headers_to_columns(headers),
                        "headers": headers,
                        "file": path,
                        "http_head": http_head,
                        "payload": payload,
                    }
                elif not self._payloads and self._passes(headers):
                    yield {
                        **_headers_to_columns(headers),
                        "headers": headers,
                        "file": path,
                    }

    def _passes(self, headers: Headers) -> bool:
        columns = _headers_to_columns(headers)
        return all(_evaluate_filter(condition, columns) for condition in self._filters)


def _list_archives(location: str) -> list[fs.FileInfo]:
    """List the archives at `location`, skipping in-progress or hidden entries (names starting with `_` or `.`)."""
    filesystem, path = resolve_filesystem(location)
    if (file_info := filesystem.get_file_info(path)).is_file:
        return [file_info]
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        if file.is_file
        and file.path.endswith(EXTENSIONS)
        and not any(
            name.startswith(("_", "."))
            for name in PurePosixPath(file.path).relative_to(path).parts
        )
    ]


def _headers_to_columns(headers: Headers) -> dict:
    columns = {column: headers.get(header) for column, header in HEADER_COLUMNS.items()}
    return {**columns, "content_length": int(headers["content-length"])}


def _is_header_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(condition, (*_COMPARISONS, *_NULL_TESTS))
    return is_supported and condition.attribute in [
        (name,) for name in (*HEADER_COLUMNS, "content_length")
    ]


def _evaluate_filter(condition: source.Filter, columns: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: a comparison with null returns None, as does its negation."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, columns)
        return None if child_result is None else not child_result
    value = columns[condition.attribute[0]]
    if isinstance(condition, source.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_TESTS):
        return (value is None) == isinstance(condition, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
