"""Event sessionization for groups of any size. Avoids `session_window`, which sorts a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag, when

from chartlake.functions.times import seconds_between, time_bucket

Aggregator = Callable[[str], Column]


def sessionize(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    gap_seconds: int,
    buckets_per_block: int = 1024,
    **aggregators: Aggregator
) -> DataFrame:
    """Merge each group's events into sessions separated by gaps longer than `gap_seconds`.

    Returns `group_cols`, `started_at`, `ended_at` and the aggregated columns. `aggregators` maps column names to
    aggregate functions that can be reapplied to their own partial results, such as `sum`.

    A time bucket of `gap_seconds` cannot contain a session gap, so events are first aggregated to one row per
    bucket. Buckets are then merged within blocks of `buckets_per_block`. Only sessions at a block boundary (at most
    two per block) can continue into another block, so only those are merged across the whole group.
    """
    spans = df.withColumns({"started_at": col(time_col), "ended_at": col(time_col)})
    start_bucket = time_bucket("started_at", gap_seconds)
    end_bucket = time_bucket("ended_at", gap_seconds)
    buckets = _aggregate_spans(
        spans.withColumn("_slot", start_bucket), [*group_cols, "_slot"], aggregators
    )

    block_keys = [*group_cols, "_block"]
    block_sessions = _merge_spans_within_gap(
        buckets.withColumn("_block", floor(col("_slot") / buckets_per_block)),
        block_keys,
        gap_seconds,
        aggregators,
    )
    at_boundary = (start_bucket % buckets_per_block == 0) | (
        (end_bucket + 1) % buckets_per_block == 0
    )
    sessions = _merge_spans_within_gap(
        block_sessions.withColumn("_block", when(~at_boundary, col("_block"))),
        block_keys,
        gap_seconds,
        aggregators,
    )
    return sessions.drop("_block")


def _merge_spans_within_gap(
    spans: DataFrame,
    group_cols: Sequence[str],
    gap_seconds: int,
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("started_at")
    idle_seconds = seconds_between(lag("ended_at").over(window), "started_at")
    flagged = spans.withColumn("_after_pause", idle_seconds > gap_seconds)
    numbered = flagged.withColumn("_session", count_if("_after_pause").over(window))
    return _aggregate_spans(numbered, [*group_cols, "_session"], aggregators).drop(
        "_session"
    )


def _aggregate_spans(
    spans: DataFrame, keys: Sequence[str], aggregators: Mapping[str, Aggregator]
) -> DataFrame:
    all_aggregators = {"started_at": F.min, "ended_at": F.max, **aggregators}
    return spans.groupBy(*keys).agg(
        *[agg_func(name).alias(name) for name, agg_func in all_aggregators.items()]
    )
