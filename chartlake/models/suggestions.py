"""Recommendations based on chart history: similar artists and charts an artist is likely to enter next."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from chartlake.models.holdout import is_held_out
from chartlake.operators.baskets import (
    symmetrize_counts,
    count_co_occurrences,
    collect_baskets,
    get_item_totals,
)
from chartlake.operators.joins import lookup_join
from chartlake.operators.neighbors import nearest_neighbors
from chartlake.operators.ordering import number_rows
from chartlake.runtime import materialize, write_scratch
from chartlake.star import Star

_SCORE_DIGITS = 9
# Target number of (artist, chart) scores that a task holds in memory at a time.
_BLOCK_SCORES = 2**20


def find_nearest_artists(star: Star, k: int = 5) -> DataFrame:
    """Find each artist's `k` nearest neighbors by cosine similarity of their placing counts per chart."""
    placings = star.placings().filter(isnotnull("artista_id"))
    weights = placings.groupBy("artista_id", "chart").agg(
        F.sum("placings").alias("placings")
    )
    return nearest_neighbors(weights, "artista_id", "chart", "placings", k)


def predict_next_charts(star: Star, k: int = 5) -> DataFrame:
    """Recommend the top `k` charts each artist has not yet entered, excluding held-out albums from training.

    The affinity from chart A to chart B is the fraction of A's artists who also entered B. A candidate's score is
    its mean affinity from the charts the artist has entered. Ties are broken in favor of the more popular chart.
    """
    catalog = star.catalog().select("chart", "chart_id")
    train_df = star.placings().filter(
        isnotnull("artista_id") & ~is_held_out("album_id")
    )
    histories = materialize(
        collect_baskets(
            lookup_join(train_df, catalog, ["chart"], "semi"), "artista_id", "chart"
        )
    )
    counts = materialize(count_co_occurrences(histories))
    chart_totals = get_item_totals(counts, "chart", "artists").join(catalog, "chart")
    charts = number_rows(
        chart_totals,
        [desc("artists"), "chart_id"],
        "popularity",
        keep=["chart", "chart_id"],
    )
    vectors = write_scratch(_build_affinity_vectors(counts, charts))

    scores = _score_top_candidates(histories, vectors, charts.count(), k)
    rank = row_number().over(
        Window.partitionBy("artista_id").orderBy(desc("score"), "popularity")
    )
    top_k = scores.withColumn("place", rank).filter(col("place") <= k)
    return lookup_join(top_k, charts, ["popularity"], "inner").select(
        "artista_id", "place", "chart_id", "score"
    )


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five artists with similar chart placings for each artist who has charted."""
    return find_nearest_artists(Star.served(spark, data_dir))


def recommend_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five catalog charts that each artist is most likely to enter next."""
    return predict_next_charts(Star.served(spark, data_dir))


def _build_affinity_vectors(counts: DataFrame, charts: DataFrame) -> DataFrame:
    """Build a sparse `affinity` vector per `chart`, indexed by `popularity` rank and including the chart itself."""
    pairs = symmetrize_counts(counts).join(
        get_item_totals(counts, "item_a", "artists"), "item_a"
    )
    affinity = col("baskets") / col("artists")
    is_same_chart = col("item_a") == col("item_b")
    by_source = lookup_join(pairs, charts, {"item_b": "chart"}, "inner").groupBy(
        col("item_a").alias("chart")
    )
    entry = struct(
        "popularity", affinity.alias("affinity"), is_same_chart.alias("is_own")
    )
    return by_source.agg(collect_list(entry).alias("offers"))


def _score_top_candidates(
    histories: DataFrame, vectors: DataFrame, charts: int, k: int
) -> DataFrame:
    """Score every chart for each artist and return the candidates for the top `k`.

    Artists are hash-partitioned into blocks, and each block receives one copy of every affinity vector it needs.
    Scores are summed and pruned within the block, so intermediate terms and low scores are never emitted as rows.
    """
    num_blocks = histories.count() * charts // _BLOCK_SCORES + 1
    block = pmod(xxhash64("artista_id"), lit(num_blocks))
    artist_charts = histories.select("artista_id", explode("items").alias("chart"))
    block_vectors = lookup_join(
        artist_charts.select(block.alias("block"), "chart").distinct(),
        vectors,
        ["chart"],
        "inner",
    )
    cogrouped = (
        artist_charts.withColumn("block", block)
        .groupBy("block")
        .cogroup(block_vectors.toDF(*block_vectors.columns).groupBy("block"))
    )
    scores = cogrouped.applyInArrow(
        lambda artist_table, vector_table: _score_block(
            artist_table, vector_table, charts, k
        ),
        "artista_id bigint, popularity bigint, score double",
    )
    return scores.withColumn("score", F.round("score", _SCORE_DIGITS))


def _score_block(
    artist_charts: pa.Table, vectors: pa.Table, charts: int, k: int
) -> pa.Table:
    artist_ids, artist_indices, chart_counts = np.unique(
        artist_charts["artista_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    # Fix the summation order so that floating-point scores do not depend on block assignment.
    vectors = vectors.sort_by("chart")
    vector_indices = pc.index_in(artist_charts["chart"], vectors["chart"]).to_numpy()
    scores = np.zeros((len(artist_ids), charts))
    for vector_idx, vector in enumerate(vectors["offers"]):
        popularity, affinity, is_same_chart = map(np.asarray, vector.values.flatten())
        artist_rows = artist_indices[vector_indices == vector_idx]
        scores[np.ix_(artist_rows, popularity - 1)] += (
            np.where(is_same_chart, -np.inf, affinity) / chart_counts[artist_rows, None]
        )
    row_idx, col_idx = _top_score_candidates(scores, k)
    return pa.table(
        {
            "artista_id": artist_ids[row_idx],
            "popularity": col_idx + 1,
            "score": scores[row_idx, col_idx],
        }
    )


def _top_score_candidates(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` finite scores, plus any that could tie with them after rounding."""
    order = np.argsort(-scores, axis=1, kind="stable")
    sorted_scores = np.take_along_axis(scores, order, axis=1)
    cutoff = sorted_scores[:, :k].min(axis=1, keepdims=True, initial=np.inf)
    is_candidate = np.isfinite(sorted_scores) & (
        sorted_scores >= cutoff - 2 * 10**-_SCORE_DIGITS
    )
    # Among exact ties, only the first `k` columns can reach the top `k`.
    tail_scores = sorted_scores[:, k:]
    is_candidate[:, k:] &= tail_scores != sorted_scores[:, : tail_scores.shape[1]]
    return np.nonzero(is_candidate)[0], order[is_candidate]
