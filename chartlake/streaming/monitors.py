"""Streaming monitors for crawl health and bronze-to-silver latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, floor, window

from chartlake.functions.naming import BRONZE_PREFIX, SILVER_PREFIX, extract_source_key
from chartlake.functions.times import seconds_between, time_bucket
from chartlake.settings import Settings
from chartlake.sources.web import fetch_outcome
from chartlake.streaming.feeds import StreamJob, deduplicate_stream, stream_table


def fetch_health(pages: DataFrame, window_duration: str = "10 minutes") -> DataFrame:
    """Count distinct fetches by outcome in each event-time window. Response bodies are never read."""
    fetches = deduplicate_stream(
        pages.select("fetch_id", "fetched_at", fetch_outcome().alias("outcome")),
        ["fetch_id"],
    )
    outcome_counts = [
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in ("ok", "skipped", "fatal")
    ]
    windows = fetches.groupBy(window("fetched_at", window_duration)).agg(
        count("*").alias("fetches"), *outcome_counts
    )
    counts = windows.select(
        col("window.start").alias("window_start"), "fetches", "ok", "skipped", "fatal"
    )
    return counts.withColumn(
        "failure_rate", (col("skipped") + col("fatal")) / col("fetches")
    )


def handoffs(listing: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Join each bronze write to every corresponding silver write that follows within `max_lag_seconds`.

    The time bucket is part of the join key, which limits fan-out for objects that are rewritten frequently.
    """

    def get_writes(prefix: str) -> DataFrame:
        key_cols = ["bucket_name", "object_key", "modified_at"]
        deduplicated = deduplicate_stream(
            listing.filter(col("object_key").startswith(prefix)).select(key_cols),
            key_cols,
        )
        return deduplicated.withColumn(
            "slot", time_bucket("modified_at", max_lag_seconds)
        )

    bronze = get_writes(BRONZE_PREFIX).withColumn(
        "slot", explode(array("slot", col("slot") + 1))
    )
    silver = get_writes(SILVER_PREFIX).withColumn(
        "object_key", extract_source_key("object_key")
    )
    lag = seconds_between("bronze_at", "silver_at")
    return (
        bronze.withColumnRenamed("modified_at", "bronze_at")
        .join(
            silver.withColumnRenamed("modified_at", "silver_at"),
            ["bucket_name", "object_key", "slot"],
        )
        .filter(lag.between(0, max_lag_seconds))
        .withColumnRenamed("object_key", "bronze_key")
        .select(
            "bucket_name",
            "bronze_key",
            "bronze_at",
            "silver_at",
            floor(lag).cast("bigint").alias("lag_seconds"),
        )
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Monitor crawl requests and failures per ten-minute window. Late rows update their event-time window."""
    metrics = fetch_health(stream_table(spark, data_dir, "album_pages", settings))
    return StreamJob.named(spark, "fetch_health", settings).upsert(
        metrics, ["window_start"]
    )


def stream_layer_handoff(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Monitor bronze-to-silver latency. Each pair of writes is emitted once, regardless of arrival order."""
    pairs = handoffs(stream_table(spark, data_dir, "bucket_objects", settings))
    return StreamJob.named(spark, "handoffs", settings).append(pairs)
