"""Exact order statistics computed from value counts to avoid sorting a group's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, sqrt, try_divide, when

from chartlake.operators.joins import lookup_join

_BLOCK_BITS = 16


def with_cumulative(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the cumulative weight `below` each value and the group `total`. Intended for low-cardinality values."""
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    below = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(weight_col)
    total = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram.withColumns({"below": below, "total": total})


def with_blockwise_cumulative(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Like `with_cumulative`, for 32-bit values of any cardinality. No window partition exceeds 65,536 rows."""
    blocked = histogram.withColumn("_block", shiftright(value_col, _BLOCK_BITS))
    block_keys = [*group_cols, "_block"]
    block_totals = with_cumulative(
        blocked.groupBy(*block_keys).agg(F.sum(weight_col).alias(weight_col)),
        group_cols,
        "_block",
        weight_col,
    )
    within_block = with_cumulative(blocked, block_keys, value_col, weight_col).drop(
        "total"
    )
    joined = lookup_join(
        within_block,
        block_totals.select(*block_keys, col("below").alias("_before"), "total"),
        block_keys,
        "inner",
    )
    return joined.withColumn("below", col("below") + col("_before")).drop(
        "_block", "_before"
    )


def value_at(rank: Column, value_col: str) -> Column:
    """Return an aggregate that selects the value at the 1-based ascending `rank` of a cumulative histogram."""
    return F.max(when(col("below") < rank, col(value_col)))


def spearman(
    df: DataFrame, group_cols: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute each group's `rows` count and `spearman` correlation of two int columns (null if either is constant)."""
    joint_counts = df.groupBy(*group_cols, x_col, y_col).agg(count("*").alias("rows"))
    ranked = joint_counts
    for column in (x_col, y_col):
        marginal_counts = joint_counts.groupBy(*group_cols, column).agg(
            F.sum("rows").alias("rows")
        )
        # Average rank of the tied rows minus the mean rank, doubled so that it is always a whole number.
        centered_rank = (
            (2 * col("below") + col("rows") - col("total"))
            .cast("double")
            .alias(f"_{column}")
        )
        rank_lookup = with_blockwise_cumulative(
            marginal_counts, group_cols, column, "rows"
        ).select(*group_cols, column, centered_rank)
        ranked = lookup_join(ranked, rank_lookup, [*group_cols, column], "inner")
    x = col(f"_{x_col}")
    y = col(f"_{y_col}")
    weight = col("rows")
    correlation = try_divide(
        F.sum(weight * x * y), sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
    )
    return ranked.groupBy(*group_cols).agg(
        F.sum(weight).alias("rows"), correlation.alias("spearman")
    )
