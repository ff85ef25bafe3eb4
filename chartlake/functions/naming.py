"""Naming conventions for snapshot keys. A silver key embeds its bronze source key to record lineage."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    regexp_substr,
    rpad,
    split_part,
    substr,
    substring_index,
    to_timestamp_ntz,
    translate,
)

from chartlake.functions.text import as_column

# Storage bucket layout: key prefixes, gold tables and timestamp formats.
BRONZE_PREFIX = "bronze_albums_"
SILVER_MARKER = "silver_"
SILVER_PREFIX = "silver_bronze_albums_"
GOLD_TABLES = (
    "dim_artista",
    "dim_album",
    "dim_parada",
    "charts_data",
    "fact_album_parada",
)
RUN_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
GOLD_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"
EXTENSION = ".parquet"

# Used for internal names, which must distinguish runs within the same second.
PRECISE_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S_%f"


def bronze_key(run_ts: datetime) -> str:
    return BRONZE_PREFIX + run_ts.strftime(RUN_TIMESTAMP_FORMAT) + EXTENSION


def silver_key(source_key: str) -> str:
    return SILVER_MARKER + source_key


def gold_prefix(table: str) -> str:
    return f"gold_{table}_"


def gold_key(table: str, run_ts: datetime) -> str:
    return gold_prefix(table) + run_ts.strftime(GOLD_TIMESTAMP_FORMAT) + EXTENSION


def gold_keys(run_ts: datetime) -> dict[str, str]:
    """Return the key for each gold table. All five share the same timestamp."""
    return {table: gold_key(table, run_ts) for table in GOLD_TABLES}


def parse_run_timestamp(source_key: str) -> datetime:
    """Parse the run timestamp from a bronze key."""
    return datetime.strptime(
        source_key, BRONZE_PREFIX + RUN_TIMESTAMP_FORMAT + EXTENSION
    )


def run_label(run_ts: datetime) -> str:
    """Format a run timestamp, including microseconds only if they are nonzero."""
    return run_ts.strftime(
        PRECISE_TIMESTAMP_FORMAT if run_ts.microsecond else RUN_TIMESTAMP_FORMAT
    )


def run_label_column(run_ts: Column | str) -> Column:
    """Format a run timestamp column the same way as `run_label`."""
    return regexp_replace(format_precise_timestamp(run_ts), "_000000$", "")


def format_run_timestamp(run_ts: Column | str) -> Column:
    """Format a run timestamp as yyyyMMdd_HHmmss. Unlike `date_format`, this is correct within a DST gap."""
    return translate(
        substring_index(as_column(run_ts).cast("string"), ".", 1), " -:", "_"
    )


def format_precise_timestamp(run_ts: Column | str) -> Column:
    """Format a run timestamp with microsecond precision, matching `PRECISE_TIMESTAMP_FORMAT`."""
    fraction = split_part(as_column(run_ts).cast("string"), lit("."), lit(2))
    return concat(format_run_timestamp(run_ts), lit("_"), rpad(fraction, 6, "0"))


def snapshot_key(prefix: str, run_ts: Column | str) -> Column:
    """Build the bronze or silver key from each row's run timestamp."""
    return concat(lit(prefix), format_run_timestamp(run_ts), lit(EXTENSION))


def extract_run_timestamp(key: Column | str) -> Column:
    """Extract the run timestamp from a bronze or silver key."""
    return to_timestamp_ntz(
        regexp_substr(key, lit("[0-9]{8}_[0-9]{6}")), lit("yyyyMMdd_HHmmss")
    )


def extract_source_key(key: Column | str) -> Column:
    """Extract the bronze source key from a silver key."""
    return substr(key, lit(len(SILVER_MARKER) + 1))
