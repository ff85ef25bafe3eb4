"""Deduplication by an explicit ordering. Map-side partial aggregation prevents skew from hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct, xxhash64


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the earliest row per key, including null keys, with `totals` aggregated over all rows for that key."""
    return _deduplicate(rows, keys, order, min_by, totals)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest row per key, including null keys, with `totals` aggregated over all rows for that key."""
    return _deduplicate(rows, keys, order, max_by, totals)


def get_first_occurrences(
    rows: DataFrame, keys: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Return each distinct key with its minimum `order` value."""
    return rows.groupBy(*keys).agg(F.min(order).alias(order))


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable,
    totals: dict[str, Column],
) -> DataFrame:
    payload = struct(*[name for name in rows.columns if name not in (*keys, *totals)])
    selected_row = agg_func(
        payload, struct(*order) if len(order) > 1 else order[0]
    ).alias("_survivor")
    # Selecting a whole row needs a sort aggregate. A leading hash avoids nearly all string comparisons in that sort.
    has_string_key = any(
        dtype == "string" for name, dtype in rows.dtypes if name in keys
    )
    grouped = (
        rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        if has_string_key
        else rows.groupBy(*keys)
    )
    deduplicated = grouped.agg(
        selected_row, *[expr.alias(name) for name, expr in totals.items()]
    )
    return deduplicated.select(*keys, "_survivor.*", *totals)
