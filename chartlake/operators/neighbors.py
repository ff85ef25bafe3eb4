"""Approximate nearest neighbors by cosine similarity, using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the vectors by a few features chosen by weighted sampling, which places similar vectors close
together. The sorted vectors are split into equal-sized blocks regardless of feature skew, and each task scores
one block at a time. The top matches from all trees are then merged. Total work is O(n log n).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from chartlake.operators.ordering import number_rows
from chartlake.runtime import materialize

_SAMPLES_PER_TREE = 4
_MATCH_SCHEMA = "id bigint, neighbor_id bigint, similarity double"


def nearest_neighbors(
    weights: DataFrame,
    id_col: str,
    feature_col: str,
    weight_col: str,
    k: int,
    block_size: int = 1024,
) -> DataFrame:
    """Find up to `k` neighbors sharing a feature with each ID, returning `neighbor_id`, `similarity` and `place`.

    `weights` must have one row per ID and feature, with a positive weight. Similarities are exact, and neighbor
    selection is exact when all vectors fit in one block. The result does not depend on partitioning.
    """
    entry = struct(
        xxhash64(feature_col).alias("feature"),
        col(weight_col).cast("double").alias("weight"),
    )
    vectors = materialize(
        weights.groupBy(col(id_col).alias("id")).agg(
            collect_list(entry).alias("vector")
        )
    )
    blocks = _assign_blocks(vectors, block_size).join(vectors, "id").groupBy("block")
    matches = blocks.applyInArrow(
        lambda block: _find_block_neighbors(block, k), _MATCH_SCHEMA
    )
    merged = matches.groupBy("id", "neighbor_id").agg(
        F.max("similarity").alias("similarity")
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "neighbor_id")
    )
    return (
        merged.withColumn("place", rank)
        .filter(col("place") <= k)
        .withColumnRenamed("id", id_col)
    )


def _assign_blocks(vectors: DataFrame, block_size: int) -> DataFrame:
    """Assign each vector a `block` per tree. More blocks need more trees to recover recall lost at block boundaries."""
    num_vectors = max(vectors.count(), 1)
    num_blocks = math.ceil(num_vectors / block_size)
    num_trees = 1 + math.ceil(2.5 * math.log2(num_blocks))
    tree_vectors = vectors.withColumn(
        "tree", explode(sequence(lit(0), lit(num_trees - 1)))
    )
    samples = {
        f"draw_{i}": _sample_feature(xxhash64("tree", lit(i)))
        for i in range(_SAMPLES_PER_TREE)
    }
    signatures = materialize(tree_vectors.withColumns(samples).drop("vector"))
    numbered = number_rows(
        signatures, ["tree", *samples, "id"], "place", keep=["tree", "id"]
    )
    block_in_tree = floor(
        (col("place") - 1) % num_vectors / math.ceil(num_vectors / num_blocks)
    )
    return numbered.select(
        "id", (block_in_tree * num_trees + col("tree")).alias("block")
    )


def _sample_feature(seed: Column) -> Column:
    """Sample a feature in proportion to its squared weight. Vectors sharing high-weight features tend to collide."""

    def sampling_key(entry: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(seed, entry["feature"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            -log(uniform) / (entry["weight"] * entry["weight"]),
            entry["feature"].alias("feature"),
        )

    return array_min(transform("vector", sampling_key))["feature"]


def _find_block_neighbors(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id")
    ids = block.column("id").to_numpy()
    vectors = block.column("vector").combine_chunks()
    entries = vectors.flatten()
    features, col_idx = np.unique(
        entries.field("feature").to_numpy(), return_inverse=True
    )
    matrix = np.zeros((len(ids), len(features)))
    matrix[
        np.repeat(np.arange(len(ids)), vectors.value_lengths().to_numpy()), col_idx
    ] = entries.field("weight")
    norms = np.linalg.norm(matrix, axis=1)
    cosines = matrix @ matrix.T
    cosines /= np.outer(norms, norms)
    np.fill_diagonal(cosines, 0)
    row_idx, matches = np.arange(len(ids)), []
    for _ in range(k):
        nearest_idx = cosines.argmax(axis=1)
        matches.append(
            (ids, ids[nearest_idx], np.minimum(cosines[row_idx, nearest_idx], 1))
        )
        cosines[row_idx, nearest_idx] = 0
    query_ids, neighbor_ids, similarities = map(np.concatenate, zip(*matches))
    return pa.table(
        {"id": query_ids, "neighbor_id": neighbor_ids, "similarity": similarities}
    ).filter(similarities > 0)
