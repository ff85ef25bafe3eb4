"""Tests for writing and reading WARC archives. The pages and the archive corruption are synthetic."""

import gzip
import hashlib
import re
from collections import defaultdict
from datetime import datetime
from io import BufferedReader, BytesIO
from random import Random

import pytest
from pyspark.sql.functions import col

from chartlake.llm.jobs import archived_pages
from chartlake.llm.warc_format import pack_record, read_records
from chartlake.llm.warc_sink import extract_capture_id, write_warc
from chartlake.llm.warc_source import WarcReader, read_warc
from chartlake.runtime import create_small_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_physical_plan
from tests.test_runtime import fail_first_attempt

NOON = datetime(2024, 5, 1, 12)
CAPTURE_SCHEMA = "capture_id bigint, url string, payload binary"
# Records as other tools write them: folded and repeated headers, and a block that looks like a record.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: one\r\n two\r\nx-note: three\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: b\r\nContent-Length: 12\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: a\r\nContent-Type: application/http\r\n"
    b"Content-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n",
]


@pytest.fixture(scope="module")
def foreign_folder(tmp_path_factory) -> str:
    archive_dir = tmp_path_factory.mktemp("archives")
    (archive_dir / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (archive_dir / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (archive_dir / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (archive_dir / "_unfinished.warc").write_bytes(THIRD_PARTY_RECORDS[0][:20])
    return str(archive_dir)


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "x" * 999,
        THIRD_PARTY_RECORDS[2].decode() * 20,
        generate_prose(1, 400_000),
    ] * 2 + ["y" * 1000] * 40
    pages = [
        (n - 5, [None, "", "http://é.example/\r\nWARC-Type: x"][n % 3], body)
        for n, body in enumerate(bodies)
    ]
    ids_by_payload, expected = defaultdict(list), []
    for page_id, _, body in pages:
        ids_by_payload[(body or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        record_fields = [
            (
                ("revisit", max(ids))
                if len(payload) >= 1000 and n < max(ids)
                else ("response", None)
            )
            for n in ids
        ]
        expected += [
            (n, len(payload), hashlib.sha1(payload).hexdigest(), *fields)
            for n, fields in zip(ids, record_fields)
        ]
    assert_same_rows(
        archived_pages(spark, write_corpus(tmp_path, pages=pages)), expected
    )


def test_retried_tasks_write_each_row_exactly_once_to_standard_gzip_files(
    spark, tmp_path
):
    rows = [
        (n, f"http://site.example/{n}", Random(n).randbytes(1500)) for n in range(30)
    ]
    rows += [rows[0], (None, None, rows[1][2])]
    captures = with_conflicting_columns(
        fail_first_attempt(
            create_small_table(spark, rows, CAPTURE_SCHEMA).repartition(2)
        ),
        "content response count",
    )
    archive_dir = tmp_path / "my archives"
    write_warc(captures, str(archive_dir), NOON, file_bytes=5000)
    records = read_warc(spark, str(archive_dir)).select(
        extract_capture_id("record_id"), "target_uri", "payload"
    )
    assert_same_rows(records, rows)
    archives = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.rglob("*.warc.gz")
    ]
    assert len(archives) > 8 and sum(
        archive.count(b"WARC/1.1\r\nWARC-Type: response\r\n") for archive in archives
    ) == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(captures, str(archive_dir), NOON)


def test_reads_third_party_archives(spark, foreign_folder):
    records = read_warc(spark, foreign_folder).select(
        "record_type", col("headers")["x-note"], "http_head", "payload"
    )
    expected = [
        ("warcinfo", "one two, three", None, b""),
        ("resource", None, None, b"WARC/1.0\r\n\r\n"),
        ("response", None, "HTTP/1.1 200 OK", b"hello"),
    ]
    assert_same_rows(records, expected * 3)
    headers_only = read_warc(spark, f"{foreign_folder}/whole.warc.gz", payloads=False)
    assert_same_rows(
        headers_only.select("content_length", "payload"),
        [(0, None), (12, None), (24, None)],
    )


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        (
            "record_type IN ('response', 'revisit') AND target_uri LIKE 'a%'",
            ["response"],
        ),
        ("NOT target_uri <=> 'a' AND content_length < 20", ["resource", "warcinfo"]),
        ("target_uri NOT IN ('a', 'c')", ["resource"]),
    ],
)
def test_header_filters_are_pushed_down(spark, foreign_folder, condition, kinds):
    filtered = read_warc(spark, foreign_folder, condition).select("record_type")
    assert not re.search(
        r"Filter .*(record_type|target_uri|content_length)", get_physical_plan(filtered)
    )
    assert_same_rows(filtered, [(record_type,) for record_type in kinds] * 3)


def test_payload_filters_are_evaluated_by_spark(spark, foreign_folder):
    filtered = read_warc(
        spark, foreign_folder, "length(payload) = 5 OR record_type = 'warcinfo'"
    )
    assert sorted(set(collect_rows(filtered.select("record_type")))) == [
        ("response",),
        ("warcinfo",),
    ]


def test_dataframe_can_be_reused_with_different_filters(spark, foreign_folder):
    records = read_warc(spark, foreign_folder, "content_length > 0")
    is_response = col("record_type") == "response"
    unioned = records.filter(is_response).union(records.filter(~is_response))
    for df in (unioned, records):
        assert_same_rows(df.select("record_type"), [("resource",), ("response",)] * 3)


def test_skipped_payload_is_not_decompressed():
    corrupt_record = bytearray(
        pack_record(
            {"WARC-Type": "resource"}, generate_prose(1, 5000).encode(), level=6
        )
    )
    corrupt_record[-3000:-2000] = bytes(1000)
    archive = bytes(corrupt_record) + pack_record(
        {"WARC-Type": "response"}, b"fine", level=6
    )
    records = read_records(
        BufferedReader(BytesIO(archive)),
        lambda headers: headers["warc-type"] == "response",
    )
    assert [block for _, block in records] == [None, b"fine"]


@pytest.mark.parametrize("wanted", [True, False])
@pytest.mark.parametrize(
    "archive",
    [
        THIRD_PARTY_RECORDS[2][:-8],
        pack_record({}, bytes(5000), level=0)[:-9],
        b"<html>",
    ],
    ids=len,
)
def test_corrupt_archives_raise(archive, wanted):
    with pytest.raises((EOFError, ValueError)):
        list(read_records(BufferedReader(BytesIO(archive)), lambda headers: wanted))


def test_small_files_share_a_partition(tmp_path):
    for name, size in {"a": 500, "b": 60, "c": 30, "d": 20}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    partitions = WarcReader(
        {"path": str(tmp_path), "partitionBytes": "100"}, None
    ).partitions()
    assert [
        "".join(path[-6] for path in partition.paths) for partition in partitions
    ] == ["a", "bc", "d"]
