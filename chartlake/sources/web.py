"""Fetch web pages as a Spark job.

A transport takes a DataFrame of requests with a `url` column and adds `fetched_at`, `status`, `error` and
`html` columns. All four are null for requests with no response.
"""

import socket
import ssl
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

Transport = Callable[[DataFrame], DataFrame]

_RESPONSE_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us")),
        ("status", pa.int32()),
        ("error", pa.string()),
        ("html", pa.string()),
    ]
)
_ERROR_NAMES = {
    ssl.SSLError: "ssl",
    TimeoutError: "timeout",
    ConnectionRefusedError: "refused",
    socket.gaierror: "dns",
}
_MAX_PAGES_IN_MEMORY = 64


def is_ok() -> Column:
    """Check for HTTP 200. Other success codes, such as 206 Partial Content, don't count as a fetched page."""
    return col("status").eqNullSafe(200)


def is_fatal() -> Column:
    """Check for a connection error that fails the whole crawl. SSL errors only skip the affected page."""
    return coalesce(col("error") != "ssl", lit(False))


def fetch_outcome() -> Column:
    """Classify a fetch as 'unanswered', 'fatal', 'ok' or 'skipped', in that order of precedence."""
    return (
        when(col("fetched_at").isNull(), "unanswered")
        .when(is_fatal(), "fatal")
        .when(is_ok(), "ok")
        .otherwise("skipped")
    )


@dataclass(frozen=True)
class ReplayTransport:
    """Replay the latest recorded response for each URL, to rerun a crawl offline."""

    recorded: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        # Grouping and joining on the same key shuffles the response bodies only once.
        responses = self.recorded.groupBy("url").agg(
            max_by(struct(*_RESPONSE_SCHEMA.names), "fetch_id").alias("answer")
        )
        return requests.join(responses.select("url", "answer.*"), "url", "left")


class FetchResult(NamedTuple):
    """The result of one request: an HTTP status (with the body on success) or a connection error name."""

    status: int | None = None
    error: str | None = None
    html: str | None = None

    @property
    def worth_retrying(self) -> bool:
        return (
            self.error != "ssl"
            if self.error
            else self.status == 429 or self.status >= 500
        )


def verifying_opener() -> urllib.request.OpenerDirector:
    """Build an HTTP client that verifies certificates and hostnames."""
    return urllib.request.build_opener(
        urllib.request.HTTPSHandler(context=ssl.create_default_context())
    )


@dataclass(frozen=True)
class HttpTransport:
    """Fetch pages on the executors. `connections` caps concurrent requests regardless of cluster size."""

    connections: int = 16
    timeout_seconds: float = 30.0
    retries: int = 2
    backoff_seconds: float = 1.0
    make_opener: Callable[[], urllib.request.OpenerDirector] = verifying_opener

    def __call__(self, requests: DataFrame) -> DataFrame:
        schema = StructType(
            [
                *requests.schema,
                *from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True),
            ]
        )
        return requests.repartition(self.connections, "url").mapInArrow(
            self._fetch_batches, schema
        )

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        opener = self.make_opener()
        for batch in batches:
            for start in range(0, batch.num_rows, _MAX_PAGES_IN_MEMORY):
                pages = batch.slice(start, _MAX_PAGES_IN_MEMORY)
                responses = [
                    self._fetch(opener, url) for url in pages.column("url").to_pylist()
                ]
                for field, values in zip(_RESPONSE_SCHEMA, zip(*responses)):
                    pages = pages.append_column(field, pa.array(values, field.type))
                yield pages

    def _fetch(self, opener: urllib.request.OpenerDirector, url: str) -> tuple:
        result = self._request(opener, url)
        for attempt in range(self.retries):
            if not result.worth_retrying:
                break
            time.sleep(self.backoff_seconds * 2**attempt)
            result = self._request(opener, url)
        return datetime.now(UTC).replace(tzinfo=None), *result

    def _request(self, opener: urllib.request.OpenerDirector, url: str) -> FetchResult:
        if not url.startswith(("https://", "http://")):
            return FetchResult(error="scheme")
        try:
            with opener.open(url, timeout=self.timeout_seconds) as response:
                return FetchResult(
                    response.status,
                    html=_decode_body(
                        response.read(), response.headers.get_content_charset()
                    ),
                )
        except urllib.error.HTTPError as http_error:
            return FetchResult(http_error.code)
        except (OSError, HTTPException) as exc:
            cause = exc.reason if isinstance(exc, urllib.error.URLError) else exc
            error_names = (
                name
                for error_type, name in _ERROR_NAMES.items()
                if isinstance(cause, error_type)
            )
            return FetchResult(error=next(error_names, "connection"))


def _decode_body(body: bytes, charset: str | None) -> str:
    """Decode a body, falling back to lossless Latin-1 because older pages often have a missing or wrong charset."""
    try:
        return body.decode(charset or "utf-8")
    except (LookupError, UnicodeDecodeError):
        return body.decode("latin-1")
