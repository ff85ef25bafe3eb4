"""Global row numbers, ranks and lags without a single-partition window.

Each operator uses a range-partitioned sort, which balances work despite key skew. `order_by` must be a total order.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from chartlake.operators.joins import lookup_join
from chartlake.runtime import write_scratch

# `monotonically_increasing_id` stores the per-partition row index in the low bits and the partition ID above them.
_ROW_BITS = 33


def with_row_order(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "row_id"
) -> DataFrame:
    """Add an increasing, non-consecutive ID that captures `order_by` for downstream grouping and sorting."""
    return df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keep: Sequence[str] | None = None,
    after: int = 0,
) -> DataFrame:
    """Number rows consecutively from `after + 1`, returning `output_col` and the columns in `keep`.

    The sorted rows are written to shared scratch storage, so the numbering survives executor loss and joins have
    size statistics. Only one count per partition is collected to the driver, to compute partition offsets.
    """
    keep = df.columns if keep is None else keep
    sorted_df = write_scratch(
        with_row_order(df, order_by, output_col).select(output_col, *keep)
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_idx = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col, row_idx + _partition_offset(sorted_df, partition_id) + after + 1
    )


def rank_rows(
    df: DataFrame, score_cols: Sequence[str], row_key: str, output_col: str
) -> DataFrame:
    """Rank rows by descending `score_cols`, as in SQL `RANK`. Supports any number of tied rows."""
    numbered = number_rows(df, [*map(desc, score_cols), row_key], output_col)
    return lookup_join(
        numbered.drop(output_col),
        numbered.groupBy(*score_cols).agg(F.min(output_col).alias(output_col)),
        score_cols,
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous_<column>` from the preceding row in each group. Like `lag`, but scales to any group size."""
    numbered = number_rows(df, [*group_cols, *order_by], "_place")
    lag_exprs = [col(column).alias(f"previous_{column}") for column in columns]
    shifted = numbered.select(
        (col("_place") + 1).alias("_place"), *group_cols, *lag_exprs
    )
    return lookup_join(numbered, shifted, ["_place", *group_cols]).drop("_place")


def _partition_offset(stored_df: DataFrame, partition_id: Column) -> Column:
    """Return an expression for the total row count of all preceding partitions."""
    if len(stored_df.inputFiles()) <= 1:
        return lit(0)
    sizes = dict(stored_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    # Pass the offsets as one string, because `lit` on a list would make one JVM call per partition.
    return get(
        split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>"), partition_id
    )
