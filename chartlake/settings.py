"""Job configuration: output locations, run timestamp and processing options."""

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

PASSWORD_ENV_VAR = "CHARTLAKE_SERVING_PASSWORD"


@dataclass(frozen=True)
class Settings:
    """Deployment settings. The defaults give a trial run that does not modify persistent data.

    root: Hadoop URI of the snapshot directory. Defaults to a new directory per job under `spark.checkpoint.dir`.
    serving_url: JDBC URL, or a directory for Parquet serving tables. Defaults to `<root>/serving`.
    serving_properties: JDBC connection properties, such as `user` and `password`.
    serving_connections: maximum number of concurrent tasks reading from or writing to the JDBC database.
    serving_database: Spark catalog database in which to register a view for each Parquet serving table.
    run_time: UTC timestamp of the daily run. Later crawls are ignored. Defaults to the latest crawl's start time.
    site_url: base URL of the ranking site. If unset, crawls replay recorded responses.
    site_connections: maximum number of concurrent requests to the site.
    files_per_batch: maximum number of files per streaming micro-batch. Defaults to all available files.
    state_partitions: number of state partitions for a new stream. Defaults to the session's shuffle partition
        count if explicitly set, otherwise one per core.
    state_on_disk: store streaming state in RocksDB. Keys are never evicted, so on-heap state only suits trial runs.
    trim_tokens: trim whitespace from silver tokens, so 'UK 2' and ' UK 2' are the same entry.
    match_year: include the year in the fact-to-album join key instead of matching the title across all years.
    """

    root: str | None = None
    serving_url: str | None = field(default=None, repr=False)
    serving_properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    serving_connections: int = 8
    serving_database: str | None = None
    run_time: datetime | None = None
    site_url: str | None = None
    site_connections: int = 16
    files_per_batch: int | None = None
    state_partitions: int | None = None
    state_on_disk: bool = True
    trim_tokens: bool = False
    match_year: bool = False

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Settings":
        """Read the `spark.chartlake.*` options. The password comes from the environment."""
        values = {}
        for name, (option, parser) in _SESSION_OPTIONS.items():
            if raw_value := spark.conf.get(f"spark.chartlake.{option}", None):
                values[name] = parser(raw_value)
        user = spark.conf.get("spark.chartlake.serving.user", None)
        password = os.environ.get(PASSWORD_ENV_VAR)
        credentials = {
            name: value
            for name, value in (("user", user), ("password", password))
            if value
        }
        return cls(serving_properties=credentials, **values)


def parse_run_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, as stored in the tables. Assume UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"Expected 'true' or 'false', not '{text}'.")
    return text.lower() == "true"


# Maps Settings fields to their config key (without the `spark.chartlake.` prefix) and value parser.
_SESSION_OPTIONS: dict[str, tuple[str, Callable[[str], Any]]] = {
    "root": ("root", str),
    "serving_url": ("serving.url", str),
    "serving_connections": ("serving.connections", int),
    "serving_database": ("serving.database", str),
    "run_time": ("runTime", parse_run_time),
    "site_url": ("site.url", str),
    "site_connections": ("site.connections", int),
    "files_per_batch": ("filesPerBatch", int),
    "state_partitions": ("state.partitions", int),
    "state_on_disk": ("state.onDisk", _parse_bool),
    "trim_tokens": ("trimTokens", _parse_bool),
    "match_year": ("matchYear", _parse_bool),
}
