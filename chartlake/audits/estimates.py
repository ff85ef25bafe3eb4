"""Single-pass summaries of the silver layer that shuffle sketches and counts instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    spark_partition_id,
    when,
    xxhash64,
)

from chartlake.functions.entries import chart_of, peak_of
from chartlake.operators.histograms import value_at, with_cumulative
from chartlake.sources.tables import ALBUM_KEY, read_latest_run, read_table

# With 2^14 registers the standard error is 0.8%, so a 5% tolerance is six standard errors.
_HLL_PRECISION_BITS = 14
# A frequent-items sketch of this size overcounts by less than 0.035% of the rows.
_MAX_TRACKED_VALUES = 10_000
_TASKS_PER_MERGE = 256


def estimate_dimension_cardinality(silver: DataFrame) -> DataFrame:
    """Estimate distinct artists, albums and entries per run. A row with null `run_ts` covers all runs."""
    dim_keys = {
        "artists": ["artista"],
        "albums": ALBUM_KEY,
        "entries": ["entrada_parada"],
    }
    sketches = [
        hll_sketch_agg(_null_safe_hash(key), _HLL_PRECISION_BITS).alias(name)
        for name, key in dim_keys.items()
    ]
    per_run = silver.groupBy("run_ts").agg(count("*").alias("row_count"), *sketches)
    overall = per_run.agg(
        F.sum("row_count").alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in dim_keys],
    )
    combined = per_run.unionByName(overall, allowMissingColumns=True)
    return combined.withColumns(
        {name: hll_sketch_estimate(name) for name in dim_keys}
    ).fillna(0)


def compute_peak_quantiles(silver: DataFrame) -> DataFrame:
    """Compute the range and quantiles of peak positions for each chart.

    A peak has at most three digits, so a full histogram is as small as a sketch, and its quantiles are exact.
    """
    token_col = "entrada_parada"
    parsed = (
        silver.groupBy(token_col)
        .count()
        .select(
            chart_of(token_col).alias("chart"),
            peak_of(token_col).alias("peak"),
            "count",
        )
    )
    # Filter on the sum so that predicate pushdown cannot move the parsing below the count, where it would run per row.
    peak_counts = parsed.groupBy("chart", "peak").agg(
        F.sum(when(isnotnull("peak"), col("count"))).alias("count")
    )
    histogram = peak_counts.filter(isnotnull("count"))
    quantile_ranks = {
        f"p{percent}": ceil(col("total") * percent / 100) for percent in (25, 50, 90)
    }
    return (
        with_cumulative(histogram, ["chart"], "peak", "count")
        .groupBy("chart")
        .agg(
            F.sum("count").alias("entries"),
            F.min("peak").alias("best_peak"),
            F.max("peak").alias("worst_peak"),
            *[
                value_at(rank, "peak").alias(name)
                for name, rank in quantile_ranks.items()
            ],
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support_divisor: int = 500
) -> DataFrame:
    """Find each column's values with a frequency of at least `1 / support_divisor`, and none below half of that.

    Sketches are merged in two stages, so no single task receives a sketch from every task of a large scan.
    """
    with_merge_group = df.withColumn(
        "share", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    partial_sketches = (
        with_merge_group.unpivot("share", list(columns), "column_name", "value")
        .groupBy("column_name", "share")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})").alias("sketch"),
    )
    return (
        merged.select(
            "column_name",
            "rows",
            inline(expr(f"approx_top_k_estimate(sketch, {2 * support_divisor})")),
        )
        .filter(
            isnotnull("item") & (col("count") * support_divisor >= 0.75 * col("rows"))
        )
        .select(
            "column_name",
            col("item").alias("frequent_value"),
            col("count").alias("estimated_rows"),
        )
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's cardinality to within 5%, per run and across all runs."""
    return estimate_dimension_cardinality(read_table(spark, data_dir, "silver_rows"))


def approx_peak_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of peak positions per chart in the latest silver run."""
    return compute_peak_quantiles(read_latest_run(spark, data_dir, "silver_rows"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent artists, titles and tokens across all silver runs, which skew joins and aggregations."""
    return find_frequent_values(
        read_table(spark, data_dir, "silver_rows"),
        ["artista", "album", "entrada_parada"],
    )


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, because `xxhash64` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))
