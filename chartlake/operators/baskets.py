"""Item co-occurrence and frequent itemsets. A basket is a row whose `items` are distinct strings sorted ascending."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from chartlake.runtime import materialize


def collect_baskets(df: DataFrame, key_col: str, item_col: str) -> DataFrame:
    """Collect one basket per key. Its size is bounded by the number of distinct items, regardless of row count."""
    return df.groupBy(key_col).agg(sort_array(collect_set(item_col)).alias("items"))


def count_co_occurrences(baskets: DataFrame) -> DataFrame:
    """Count the `baskets` containing each pair `item_a <= item_b`. Pairs of equal items give per-item totals.

    This is the Gram matrix of the basket-by-item matrix. Each task computes partial products for its batches and
    Spark sums them, which avoids exploding each basket into one row per pair.
    """
    partial_counts = baskets.select("items").mapInArrow(
        _compute_gram_matrices, "item_a string, item_b string, baskets bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )


def get_item_totals(counts: DataFrame, item_col: str, total_col: str) -> DataFrame:
    """Return per-item totals from the diagonal of `count_co_occurrences`, using the given column names."""
    diagonal = counts.filter(col("item_a") == col("item_b"))
    return diagonal.select(
        col("item_a").alias(item_col), col("baskets").alias(total_col)
    )


def symmetrize_counts(counts: DataFrame) -> DataFrame:
    """Expand the upper triangle returned by `count_co_occurrences` into the full symmetric matrix."""
    lower_triangle = counts.filter(col("item_a") != col("item_b")).select(
        "item_b", "item_a", "baskets"
    )
    return counts.union(lower_triangle)


def frequent_sets(
    baskets: DataFrame, counts: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to `max_size` items that occur in at least `min_support` baskets.

    `counts` is the output of `count_co_occurrences`. Each pass grows the itemsets by one item, using only
    extensions already known to be frequent. MLlib's FP-growth has no itemset size limit, so a few identical
    large baskets would make it enumerate all their subsets.
    """
    pairs = counts.filter(
        (col("item_a") != col("item_b")) & (col("baskets") >= min_support)
    )
    levels = [
        pairs.select(
            array("item_a").alias("prefix"), col("item_b").alias("item"), "baskets"
        )
    ]
    empty_prefix = array().cast("array<string>").alias("prefix")
    projected_baskets = _extend_prefixes(
        baskets.select(empty_prefix, "items", lit(1).alias("baskets"))
    )
    for _ in range(2, max_size):
        extensions = (
            levels[-1].groupBy("prefix").agg(collect_list("item").alias("extensions"))
        )
        pruned = (
            projected_baskets.join(extensions, "prefix")
            .groupBy("prefix", array_intersect("items", "extensions").alias("items"))
            .agg(F.sum("baskets").alias("baskets"))
        )
        projected_baskets = _extend_prefixes(materialize(pruned))
        candidates = projected_baskets.withColumn("item", explode("items")).groupBy(
            "prefix", "item"
        )
        levels.append(
            materialize(
                candidates.agg(F.sum("baskets").alias("baskets")).filter(
                    col("baskets") >= min_support
                )
            )
        )
    return reduce(DataFrame.union, levels).select(
        array_append("prefix", col("item")).alias("items"), "baskets"
    )


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    """Emit a row for each item except the last, appending it to `prefix` and keeping only the items after it."""
    leading_items = F.slice("items", 1, size("items") - 1)
    exploded = projected_baskets.filter(size("items") > 1).select(
        "*", posexplode(leading_items).alias("place", "item")
    )
    suffix = F.slice("items", col("place") + 2, size("items"))
    return exploded.select(
        array_append("prefix", col("item")).alias("prefix"),
        suffix.alias("items"),
        "baskets",
    )


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of each batch's Gram matrix, computed as a row-wise sparse product."""
    for batch in batches:
        items = batch.column("items").flatten().dictionary_encode()
        if not len(items):
            continue
        # `codes` holds the flattened baskets. An item's matrix row counts that item and those after it in its baskets.
        codes = items.indices.to_numpy()
        sizes = batch.column("items").value_lengths().to_numpy()
        basket_ends = np.repeat(np.cumsum(sizes), sizes)
        positions_by_item = np.split(
            np.argsort(codes), np.cumsum(np.bincount(codes))[:-1]
        )
        matrix_rows = []
        for item_code, positions in enumerate(positions_by_item):
            paired_codes, counts = np.unique(
                codes[_concat_ranges(positions, basket_ends[positions])],
                return_counts=True,
            )
            matrix_rows.append(
                (np.full(len(paired_codes), item_code), paired_codes, counts)
            )
        codes_a, codes_b, counts = map(np.concatenate, zip(*matrix_rows))
        vocabulary = items.dictionary
        yield pa.record_batch(
            {
                "item_a": vocabulary.take(codes_a),
                "item_b": vocabulary.take(codes_b),
                "baskets": counts,
            }
        )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, end)` into a single array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
