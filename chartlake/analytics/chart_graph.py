"""Relationships between charts, based on their shared albums."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, lit, product, size

from chartlake.operators.baskets import (
    symmetrize_counts,
    count_co_occurrences,
    collect_baskets,
    frequent_sets,
    get_item_totals,
)
from chartlake.operators.joins import lookup_join
from chartlake.runtime import materialize, write_scratch
from chartlake.star import Star

_ITERATIONS_PER_WRITE = 5


def build_album_baskets(star: Star) -> DataFrame:
    """Collect the distinct charts of each charted album into a basket."""
    return collect_baskets(star.placings(), "album_id", "chart")


def compute_chart_overlap(star: Star) -> DataFrame:
    """Compute the shared album count and Jaccard similarity for each pair of charts with an album in common."""
    counts = materialize(count_co_occurrences(build_album_baskets(star)))
    pairs = counts.filter(col("item_a") != col("item_b")).toDF(
        "chart_a", "chart_b", "shared_albums"
    )
    for side in "ab":
        pairs = pairs.join(
            get_item_totals(counts, f"chart_{side}", f"albums_{side}"), f"chart_{side}"
        )
    jaccard = col("shared_albums") / (
        col("albums_a") + col("albums_b") - col("shared_albums")
    )
    return pairs.select("chart_a", "chart_b", "shared_albums", jaccard.alias("jaccard"))


def find_frequent_itemsets(
    star: Star, min_albums: int = 5, support_divisor: int = 200, max_size: int = 4
) -> DataFrame:
    """Find chart sets shared by at least `min_albums` albums and at least `1 / support_divisor` of charted albums."""
    baskets = materialize(build_album_baskets(star))
    album_count = baskets.count()
    counts = materialize(count_co_occurrences(baskets))
    itemsets = frequent_sets(
        baskets,
        counts,
        max(min_albums, math.ceil(album_count / support_divisor)),
        max_size,
    )
    members = lookup_join(
        itemsets.withColumn("chart", explode("items")),
        get_item_totals(counts, "chart", "listed"),
        ["chart"],
    )
    return (
        members.groupBy("items", "baskets")
        .agg(product(col("listed") / album_count).alias("by_chance"))
        .select(
            array_join("items", ", ").alias("chart_set"),
            size("items").alias("set_size"),
            col("baskets").alias("albums"),
            (col("baskets") / album_count / col("by_chance")).alias("lift"),
        )
    )


def compute_hits_scores(star: Star, iterations: int = 20) -> DataFrame:
    """Compute HITS hub and authority scores (Kleinberg, 1999) for albums and charts. Each set of scores sums to 1.

    Propagating chart scores to albums and back is equivalent to multiplying by the chart co-occurrence matrix.
    Albums are therefore scanned twice in total rather than twice per iteration: to build the matrix and to score them.
    """
    baskets = materialize(build_album_baskets(star))
    chart_scores = _run_power_iteration(
        symmetrize_counts(write_scratch(count_co_occurrences(baskets))), iterations
    )
    edges = baskets.select("album_id", explode("items").alias("chart"))
    album_scores = (
        lookup_join(edges, chart_scores, ["chart"], "inner")
        .groupBy("album_id")
        .agg(F.sum("per_album").alias("score"))
    )
    scores = album_scores.unionByName(
        chart_scores.select("chart", "score"), allowMissingColumns=True
    )
    return scores.select("album_id", "chart", "score")


def chart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the album overlap between each pair of charts."""
    return compute_chart_overlap(Star.served(spark, data_dir))


def frequent_chart_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four charts that frequently share albums, with their lift."""
    return find_frequent_itemsets(Star.served(spark, data_dir))


def chart_album_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score albums by the charts they appear on, and charts by the albums they list, using HITS."""
    return compute_hits_scores(Star.served(spark, data_dir))


def _run_power_iteration(matrix: DataFrame, iterations: int) -> DataFrame:
    """Return each chart's final `score` and its `per_album` contribution in the last iteration.

    Normalization commutes with the multiplication, so scores are normalized only when written, every few iterations.
    """

    def multiply(scores: DataFrame) -> DataFrame:
        grouped = lookup_join(matrix, scores, {"item_b": "chart"}, "inner").groupBy(
            col("item_a").alias("chart")
        )
        return grouped.agg(F.sum(col("baskets") * col("score")).alias("score"))

    def write_and_normalize(scores: DataFrame) -> DataFrame:
        written = write_scratch(scores)
        return written.withColumn(
            "score", col("score") / written.agg(F.sum("score")).first()[0]
        )

    chart_sizes = get_item_totals(matrix, "chart", "albums")
    scores = chart_sizes.select("chart", lit(1.0).alias("score"))
    for remaining in reversed(range(iterations - 1)):
        scores = (
            multiply(scores)
            if remaining % _ITERATIONS_PER_WRITE
            else write_and_normalize(multiply(scores))
        )
    total_album_score = (
        scores.join(chart_sizes, "chart")
        .agg(F.sum(col("score") * col("albums")))
        .first()[0]
    )
    contributions = scores.select(
        "chart", (col("score") / total_album_score).alias("per_album")
    )
    return write_and_normalize(multiply(scores)).join(contributions, "chart")
