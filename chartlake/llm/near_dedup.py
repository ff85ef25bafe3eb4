"""Group near-duplicate documents using SuperMinHash LSH, exact shingle-set verification and union-find.

A single bucket may hold a third of the corpus, so its candidate pairs are never fully enumerated:

1. Deduplicate documents with identical shingle sets, and keep only those that share a bucket with another document.
2. Compare each bucket member with the bucket's most central member. This resolves a cluster of near-duplicates in
   time linear in its size.
3. For buckets that still span multiple components, prune members with too many unique shingles to reach the
   threshold. Pruning loses no matches and removes documents that only share a passage.
4. Compare the remaining candidates in pairs of bounded-size blocks, emitting only edges that merge two components.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from chartlake.llm.batches import temp_column_name, with_arrow_columns
from chartlake.llm.superminhash import ShingleSets, SimilarityConfig, compute_band_keys
from chartlake.llm.union_find import UnionFind, find_connected_components
from chartlake.llm.words import dense_codes
from chartlake.operators.joins import lookup_join
from chartlake.runtime import scratch_space, write_scratch


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = 100_000,
) -> DataFrame:
    """Return one row per document with its integer key, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the smallest key in the connected component, and the document with that key is kept. Null texts
    and texts without words match nothing. Each key must identify one text; rows with a duplicate key all get that
    document's result. Rows with a null key are kept and match nothing. The similarity threshold is inclusive. Texts
    are never truncated, other columns are ignored regardless of name, and empty input gives empty output.

    Pairwise comparison works on two blocks at a time, each with about `block_shingles` shingles. This setting bounds
    task memory and does not affect the result.
    """
    texts = docs.select(
        col(key_col).cast("bigint").alias("id"), col(text_col).alias("text")
    )
    with scratch_space(docs.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(texts, similarity))
        sketches = lookup_join(
            sketches, materialize(_find_duplicate_sets(sketches)), ["digest"]
        ).withColumn("node", nvl("original", "id"))
        members = materialize(
            _find_candidate_buckets(
                sketches.filter(isnotnull("digest") & (col("id") == col("node")))
            )
        )
        collision_counts = materialize(
            members.groupBy("id").agg(
                F.sum("n_members").alias("mates"), F.min("size").alias("size")
            )
        )
        members = members.drop("size").join(collision_counts, "id")
        candidates = (
            texts.join(materialize(collision_counts.select("id")), "id", "semi")
            .groupBy("id")
            .agg(F.min("text").alias("text"))
        )
        shingle_sets = materialize(_compute_shingles(candidates, similarity))

        components = find_connected_components(
            _link_to_bucket_centres(members, shingle_sets, similarity)
        )
        unresolved = materialize(
            _prune_candidates(
                materialize(_assign_unresolved_partitions(members, components)),
                shingle_sets,
                similarity,
            )
        )
        merges = find_connected_components(
            _find_cross_component_links(
                unresolved, shingle_sets, similarity, block_shingles
            )
        )

        labelled = lookup_join(
            sketches.select("id", "size", "node"),
            _get_component_min_ids(components, merges),
            ["node"],
        )
        component_id = nvl("smallest", "node")
        result = labelled.select(
            "id", "size", component_id, component_id.eqNullSafe(col("id"))
        )
        return write_scratch(result.toDF(key_col, "n_shingles", "component_id", "kept"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each group, preserving its columns and deduplicating by key."""
    groups = find_near_duplicate_groups(docs, similarity, key_col, text_col).dropna(
        subset=key_col
    )
    temp_key_col = temp_column_name()
    key_counts = groups.groupBy(col(key_col).alias(temp_key_col), "kept").count()
    affected_keys = write_scratch(
        key_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    join_condition = col(key_col) == col(temp_key_col)
    unique_docs = docs.join(affected_keys.select(temp_key_col), join_condition, "anti")
    duplicate_keys = affected_keys.filter("kept").select(temp_key_col)
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(
            docs.join(duplicate_keys, join_condition, "semi").dropDuplicates([key_col])
        )
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's `size`, LSH `buckets` and `digest`. The digest is null for null IDs and empty sets."""

    def sketch_batch(batch: pa.Array) -> dict:
        shingle_sets = ShingleSets.of(batch, similarity.shingle_words)
        buckets = pa.FixedSizeListArray.from_arrays(
            compute_band_keys(shingle_sets, similarity).ravel(), similarity.bands
        )
        return {
            "size": shingle_sets.sizes,
            "digest": [*map(xxhash.xxh3_128_digest, shingle_sets.each())],
            "buckets": buckets,
        }

    sketches = with_arrow_columns(
        texts, "text", sketch_batch, "size bigint, digest binary, buckets array<bigint>"
    ).drop("text")
    return sketches.withColumn(
        "digest", when(isnotnull("id") & (col("size") > 0), col("digest"))
    )


def _compute_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> dict:
        shingle_sets = ShingleSets.of(batch, similarity.shingle_words)
        return {
            "shingles": pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            )
        }

    return with_arrow_columns(
        texts, "text", shingle_batch, "shingles array<bigint>"
    ).drop("text")


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each `digest` shared by multiple documents, with the smallest document ID as `original`."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    return id_ranges.filter(isnotnull("digest") & (col("original") < col("last"))).drop(
        "last"
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return `id`, `size`, `bucket` and `n_members` for each member of a bucket with multiple documents."""
    members = sketches.select("id", "size", explode("buckets").alias("bucket"))
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )
    return lookup_join(members, candidate_buckets, ["bucket"], "inner")


def _link_to_bucket_centres(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from bucket members to their centre, the member with the most LSH collisions (`mates`)."""
    centre_expr = F.max(
        struct("mates", col("id").alias("centre"), col("size").alias("central_size"))
    ).alias("best")
    centres = (
        members.groupBy("bucket")
        .agg(centre_expr)
        .select("bucket", "best.centre", "best.central_size")
    )
    sizes = col("size"), col("central_size")
    can_match = (col("id") != col("centre")) & similarity.links(least(*sizes), *sizes)
    pairs = (
        lookup_join(members, centres, ["bucket"], "inner")
        .filter(can_match)
        .select("id", "centre", *sizes)
        .distinct()
    )
    pairs = lookup_join(
        pairs.join(shingle_sets, "id"),
        shingle_sets.toDF("centre", "central_shingles"),
        ["centre"],
        "inner",
    )
    overlap = size(array_intersect("shingles", "central_shingles")).cast("bigint")
    return pairs.filter(similarity.links(overlap, *sizes)).select("id", "centre")


def _assign_unresolved_partitions(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets with their `component`, partition key (`home`) and `least_size`.

    Two-member buckets have already been fully compared. The rest are partitioned by the component of their centre,
    so a document is shuffled once per partition rather than once per band.
    """
    large_bucket_members = lookup_join(
        members.filter(col("n_members") > 2), components, {"id": "node"}
    )
    large_bucket_members = large_bucket_members.withColumn(
        "component", nvl("component", "id")
    )
    buckets = large_bucket_members.groupBy("bucket").agg(
        F.max(struct("mates", "component"))["component"].alias("home"),
        F.min("size").alias("least_size"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    assignments = lookup_join(
        large_bucket_members, buckets.filter("is_open"), ["bucket"], "inner"
    ).groupBy("home", "id", "component", "size")
    return assignments.agg(F.min("least_size").alias("least_size"))


def _prune_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop candidates that share too few shingles with the other candidates to reach the similarity threshold."""
    shingles = shingle_sets.join(candidates, "id", "semi").select(
        "id", explode("shingles").alias("shingle")
    )
    id_ranges = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), F.max("id").alias("last")
    )
    unique_counts = (
        id_ranges.filter(col("id") == col("last"))
        .groupBy("id")
        .agg(count("*").alias("private"))
    )
    # Upper bound on similarity: assume a match has every non-unique shingle and is as small as the buckets allow.
    max_overlap = col("size") - nvl("private", lit(0))
    can_match = similarity.links(
        max_overlap, col("size"), greatest(max_overlap, "least_size")
    )
    return (
        candidates.join(unique_counts, "id", "left")
        .filter(can_match)
        .select("home", "id", "component", "size")
    )


def _get_component_min_ids(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply `merges` to `components` and map each linked `node` to the `smallest` ID in its component."""
    relabelled = lookup_join(
        components, merges.toDF("component", "merged"), ["component"]
    )
    relabelled = relabelled.select(
        "node", nvl("merged", "component").alias("component")
    )
    final_components = relabelled.union(merges.join(components, "node", "anti"))
    min_ids = final_components.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(final_components, min_ids, ["component"]).drop("component")


def _find_cross_component_links(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find edges between components by comparing blocks pairwise within each partition (`home`).

    A partition's largest component is hashed into blocks with negative IDs, which need no comparison with each other.
    """
    component_weights = unresolved.groupBy("home", "component").agg(
        F.sum("size").alias("weight")
    )
    partitions = component_weights.groupBy("home").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.max("weight") / block_shingles).alias("inner_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "outer_blocks"
        ),
    )
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    id_hash = xxhash64("id")
    in_largest = col("component") == col("largest")
    block_id = when(in_largest, -1 - pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    candidates = lookup_join(
        unresolved, partitions.filter(n_outer > 0), ["home"], "inner"
    ).join(shingle_sets, "id")
    replicated = candidates.withColumn(
        "met", explode(sequence(when(in_largest, 0).otherwise(-n_inner), n_outer - 1))
    )
    low = least(block_id, "met").alias("low")
    high = greatest(block_id, "met").alias("high")
    block_pairs = replicated.select(
        "home", low, high, block_id.alias("block"), "component", "shingles"
    ).groupBy("home", "low", "high")

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        return _compare_block_pair(block_pair, similarity)

    return block_pairs.applyInArrow(compare_blocks, "node bigint, component bigint")


def _compare_block_pair(block_pair: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each shingle set in the high block with the whole low block (vectorized) and return a spanning forest."""
    shingles = block_pair["shingles"].combine_chunks()
    components = block_pair["component"].to_numpy()
    codes = dense_codes(shingles.flatten())
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    in_low, in_high = (
        block_pair["block"].to_numpy() == block_pair[side][0].as_py()
        for side in ("low", "high")
    )
    low_codes = codes[np.repeat(in_low, sizes)]
    low_sizes = sizes[in_low]
    low_components = components[in_low]
    ends = sizes.cumsum()
    low_starts = low_sizes.cumsum() - low_sizes
    union_find = UnionFind()
    in_row = np.zeros(len(codes), bool)
    for row in np.flatnonzero(in_high & in_low.any()):
        row_codes = codes[ends[row] - sizes[row] : ends[row]]
        in_row[row_codes] = True
        overlaps = np.add.reduceat(in_row[low_codes], low_starts, dtype=np.int64)
        in_row[row_codes] = False
        for matched_component in np.unique(
            low_components[similarity.links(overlaps, sizes[row], low_sizes)]
        ).tolist():
            union_find.unite(int(components[row]), matched_component)
    nodes = list(union_find.parents)
    return pa.table(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(union_find.root, nodes), pa.int64()),
        }
    )
