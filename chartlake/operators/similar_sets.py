"""Exact Jaccard similarity self-join using prefix filtering (Xiao, Wang, Lin and Yu, 2008; Wang, Li and Feng, 2012).

With tokens sorted by ascending frequency, two sets that meet the threshold share one token in their prefixes, and
two tokens in slightly longer prefixes. Joining on these signatures avoids comparing all pairs within a group.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chartlake.operators.joins import lookup_join
from chartlake.runtime import materialize, write_scratch

# Sets up to this size use rare token pairs as signatures. Larger sets would have too many pairs, so use single tokens.
_SMALL_SET_THRESHOLD = 40


def find_similar_pairs(
    df: DataFrame,
    group_col: str,
    name_col: str,
    tokens_col: str,
    threshold: Fraction,
    salt_bucket_size: int = 2_000,
) -> DataFrame:
    """Find all pairs within a group whose distinct tokens have a Jaccard similarity of at least `threshold`.

    Returns `group_col`, `<name_col>_a`, `<name_col>_b` (the greater name) and `similarity`. Signatures shared by
    more than `salt_bucket_size` sets are salted to spread their comparisons across tasks.
    """
    sets = df.filter(F.size(tokens_col) > 0).select(
        group_col, name_col, col(tokens_col).alias("tokens")
    )
    sets = materialize(sets.withColumn("id", monotonically_increasing_id()))
    signatures = _with_salt_buckets(
        _build_signatures(_sort_tokens_by_frequency(sets, group_col), threshold),
        salt_bucket_size,
    )
    pairs = _find_candidate_pairs(signatures, threshold)
    for side in "ab":
        side_df = sets.select(
            *[col(column).alias(f"{column}_{side}") for column in sets.columns]
        )
        pairs = pairs.join(side_df, f"id_{side}")
    intersection_size = F.size(array_intersect("tokens_a", "tokens_b"))
    union_size = F.size("tokens_a") + F.size("tokens_b") - intersection_size
    pair_cols = (f"{name_col}_a", f"{name_col}_b")
    return pairs.filter(
        _meets_threshold(intersection_size, threshold, union_size)
    ).select(
        col(f"{group_col}_a").alias(group_col),
        least(*pair_cols).alias(pair_cols[0]),
        greatest(*pair_cols).alias(pair_cols[1]),
        (intersection_size / union_size).alias("similarity"),
    )


def _meets_threshold(value: Column, ratio: Fraction, total: Column) -> Column:
    """Check `value >= ratio * total` using integer arithmetic, so pairs exactly at the threshold are kept."""
    return value * ratio.denominator >= total * ratio.numerator


def _sort_tokens_by_frequency(sets: DataFrame, group_col: str) -> DataFrame:
    """Sort each set's tokens rarest first and add `outline`, a 64-bit bitmap that XORs one hashed bit per token."""
    tokens = sets.select(
        "id", xxhash64(group_col).alias("group"), explode("tokens").alias("token")
    )
    tokens_with_counts = lookup_join(
        tokens, write_scratch(tokens.groupBy("token").count()), ["token"], "inner"
    )
    token_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash("token"), 64)
    )
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    return materialize(
        tokens_with_counts.groupBy("id", "group").agg(
            sorted_tokens.alias("tokens"), bit_xor(token_bit).alias("outline")
        )
    )


def _build_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit one row per set and signature. `room` is the maximum overlap if these are a pair's first shared tokens."""
    size = F.size("tokens")
    # Maximum number of a set's tokens that can be missing from a matching set.
    max_unmatched = floor(
        size * (1 - threshold).numerator / (1 - threshold).denominator
    ).cast("int")
    prefix_end = least(max_unmatched + 1, size - 1)
    use_token_pairs = _meets_threshold(lit(_SMALL_SET_THRESHOLD), threshold, size) & (
        col("first") < prefix_end
    )
    use_single_tokens = (size > _SMALL_SET_THRESHOLD) | (size - max_unmatched == 1)
    # A single-token signature is encoded as a pair of identical positions.
    second_positions = concat(
        when(use_single_tokens, array("first")).otherwise(array()),
        when(use_token_pairs, sequence(col("first") + 1, prefix_end)).otherwise(
            array()
        ),
    )
    positions = sets.withColumn(
        "first", explode(sequence(lit(0), max_unmatched))
    ).withColumn("second", explode(second_positions))
    num_skipped = col("second") - (col("second") > col("first")).cast("int")
    signature = xxhash64("group", get("tokens", "first"), get("tokens", "second"))
    signatures = positions.withColumns(
        {"signature": signature, "size": size, "room": size - num_skipped}
    )
    return signatures.select("signature", "id", "size", "room", "outline")


def _with_salt_buckets(signatures: DataFrame, salt_bucket_size: int) -> DataFrame:
    """Add `lanes`, the number of salt buckets for each signature."""
    bucket_counts = signatures.groupBy("signature").agg(
        ceil(count("*") / salt_bucket_size).cast("int").alias("lanes")
    )
    skewed_signatures = write_scratch(bucket_counts.filter(col("lanes") > 1))
    return signatures.join(skewed_signatures, "signature", "left").fillna(1, "lanes")


def _find_candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ID pairs that share a signature and pass the positional (`room`) and bitmap (`outline`) filters."""
    # Two sets meet the threshold if their overlap is at least this fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    smaller = signatures.filter(
        _meets_threshold(col("room"), min_overlap_ratio, 2 * col("size"))
    )
    smaller = smaller.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    ).alias("a")
    larger = signatures.withColumn("lane", pmod(F.hash("id"), "lanes")).alias("b")
    total_size = col("a.size") + col("b.size")
    hamming_distance = bit_count(col("a.outline").bitwiseXOR(col("b.outline")))
    return (
        larger.join(smaller, ["signature", "lane"])
        .filter(
            _meets_threshold(
                total_size - hamming_distance, min_overlap_ratio, 2 * total_size
            )
        )
        .filter(
            _meets_threshold(least("a.room", "b.room"), min_overlap_ratio, total_size)
        )
        .filter(struct("a.size", "a.id") < struct("b.size", "b.id"))
        .select(col("a.id").alias("id_a"), col("b.id").alias("id_b"))
        .distinct()
    )
