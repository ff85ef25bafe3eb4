"""Write captures to WARC archives, deduplicating identical payloads with revisit records."""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    nvl,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
)

from chartlake.llm.warc_format import (
    format_sha1_digest,
    resolve_filesystem,
    pack_record,
)
from chartlake.operators.joins import lookup_join
from chartlake.runtime import scratch_space
from chartlake.sources.folders import Folder

# Standard WARC profile for a revisit record whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    captures: DataFrame,
    output_dir: str,
    captured_at: datetime,
    media_type: str = "text/html; charset=utf-8",
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**27,
    compression_level: int = 3,
) -> None:
    """Write one record per (`capture_id`, `url`, `payload`) row to a new directory of `.warc.gz` files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the highest `capture_id` becomes
    the response record, and the others become revisit records that reference it. A null payload is written as empty,
    a null URL omits its header, and rows with a null ID are always responses. Duplicate rows are preserved, payloads
    are never truncated, other columns are ignored, and empty input produces a directory with no archives.
    `captured_at` must be in UTC.

    Tasks write files of about `file_bytes` to a staging directory. Only files from successful task attempts are
    committed, so a lost executor cannot leave duplicate or truncated records.
    """
    spark = captures.sparkSession
    target = Folder(captures.sparkSession, output_dir)
    if target.exists(""):
        raise FileExistsError(f"{output_dir} exists already.")
    df = captures.select(
        col("capture_id").cast("bigint"),
        "url",
        nvl(col("payload").cast("binary"), lit(b"")).alias("payload"),
    )
    is_dedup_candidate = (length("payload") >= min_revisit_bytes) & col(
        "capture_id"
    ).isNotNull()
    df = df.withColumn("content", when(is_dedup_candidate, unhex(sha2("payload", 256))))
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    with scratch_space(spark) as materialize, target.staging() as staging_dir:
        staging_uri = target.full_uri(staging_dir)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records = (
                _serialize_record(row, warc_date, media_type, compression_level)
                for batch in batches
                for row in batch.to_pylist()
            )
            for first_record in records:
                yield pa.record_batch(
                    {
                        "name": [
                            _write_file(
                                staging_uri, chain([first_record], records), file_bytes
                            )
                        ]
                    }
                )

        records = df.join(
            materialize(_find_revisits(materialize(df.drop("payload")))),
            ["capture_id", "content"],
            "left",
        )
        for file in (
            records.drop("content").mapInArrow(write_files, "name string").collect()
        ):
            target.rename(f"{staging_dir}/{file.name}", file.name)
    target.touch("_SUCCESS")


def extract_capture_id(record_id: Column | str) -> Column:
    """Extract the `capture_id` from a record ID generated by `write_warc`. Return null for any other ID."""
    return regexp_extract(record_id, r"^<urn:capture:.*:(-?\d+)>$", 1).try_cast(
        "bigint"
    )


def _find_revisits(df: DataFrame) -> DataFrame:
    """Map each capture with a duplicate `content` hash to its response's ID and URL, without shuffling payloads."""
    df = df.dropna(subset="content")
    response = F.max(struct("capture_id", "url")).alias("response")
    duplicate_hashes = (
        df.groupBy("content")
        .agg(response, count("*").alias("count"))
        .filter(col("count") > 1)
    )
    with_response = lookup_join(
        df.drop("url"), duplicate_hashes.drop("count"), ["content"], "inner"
    )
    return with_response.filter(
        col("capture_id") < col("response.capture_id")
    ).distinct()


def _serialize_record(
    row: dict, warc_date: str, media_type: str, compression_level: int
) -> bytes:
    payload = row["payload"]
    response = row["response"]
    headers = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": f"<urn:capture:{warc_date}:{row['capture_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": format_sha1_digest(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http; msgtype=response",
    }
    if response:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = (
            f"<urn:capture:{warc_date}:{response['capture_id']}>"
        )
        headers["WARC-Refers-To-Target-URI"] = response["url"]
        headers["WARC-Refers-To-Date"] = warc_date
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return pack_record(
        headers, http_head if response else http_head + payload, compression_level
    )


def _write_file(output_uri: str, records: Iterator[bytes], file_bytes: int) -> str:
    """Write records to a uniquely named file, stopping once it reaches `file_bytes`, and return the filename."""
    (filesystem, path), filename = (
        resolve_filesystem(output_uri),
        f"part-{uuid.uuid4().hex}.warc.gz",
    )
    filesystem.create_dir(path)
    with filesystem.open_output_stream(
        f"{path}/{filename}", compression=None, buffer_size=2**20
    ) as file:
        for record in records:
            file.write(record)
            if file.tell() >= file_bytes:
                break
    return filename
