"""Quality filtering with two fixed base rules and an isolation forest on text statistics (Liu, Ting and Zhou, 2008).

Random splits isolate an outlier in a few steps, so a short mean path length indicates an anomaly.
The forest is trained only on documents labelled good, because low-quality ones form large clusters that cause masking.
Every feature is a ratio, and split thresholds are sampled from the node's remaining subrange of [0, 1]. A feature that
is always 0 in good text, such as the symbol ratio, can therefore still isolate outliers, while one stray digit does not.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col

from chartlake.llm.batches import filter_by_computed_columns, with_arrow_columns
from chartlake.llm.learning import (
    feature_vector,
    build_labelled_examples,
    collect_training_sample,
    with_score,
)
from chartlake.llm.text_stats import RATIOS, count_texts, ratio_matrix, shares
from chartlake.llm.trees import Split, Tree, predict
from chartlake.runtime import scratch_space

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Isolation forest with subsample size `rows_per_tree` that rejects documents scoring above `threshold`."""

    trees: tuple[Tree, ...]
    rows_per_tree: int
    threshold: float = 1.0

    def anomaly_scores(self, features: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1], higher for shorter paths. An empty forest scores every row 0."""
        if not self.trees:
            return np.zeros(len(features))
        mean_path_length = sum(predict(tree, features) for tree in self.trees) / len(
            self.trees
        )
        return 2.0 ** (-mean_path_length / expected_path_length(self.rows_per_tree))

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add `anomaly_score`, `base_failed` and `kept` to a DataFrame that has the `with_text_stats` columns.

        Rows are evaluated independently, so duplicates get the same result and empty input gives empty output. Null
        and empty texts fail the minimum word count; there is no maximum. A score equal to the threshold passes.
        Existing columns with any of the three names are overwritten.
        """
        scored_df = with_score(
            stats_df, "anomaly_score", _build_feature_vector(), self.anomaly_scores
        )
        is_inlier = col("anomaly_score") <= self.threshold
        base_failed = fails_base_rules(col)
        return scored_df.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & is_inlier}
        )

    def filter(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the documents that `judge` would mark as `kept`, with the input schema unchanged.

        Requires no shuffle. Statistics and rules are evaluated in one step, so each task needs only one Python worker.
        """

        def evaluate_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            counts = count_texts(texts)
            is_inlier = self.anomaly_scores(ratio_matrix(counts)) <= self.threshold
            return {"kept": ~fails_base_rules(counts.get) & is_inlier}

        return filter_by_computed_columns(
            docs_df,
            text_col,
            lambda df: with_arrow_columns(df, "text", evaluate_batch, "kept boolean"),
            col("kept"),
        )


def fit_quality_rules(
    stats_df: DataFrame,
    labels_df: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    n_trees: int = 200,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> QualityRules:
    """Fit the forest on at most `n_trees * rows_per_tree` good rows and calibrate its threshold on all labelled rows.

    `stats_df` has the `with_text_stats` columns; `labels_df` labels good documents 1 and bad ones 0. Rows with a null
    key or label, and rows that fail the base rules, are ignored. The threshold minimises misclassifications, with ties
    resolved to the median candidate. With fewer than two good rows, only the base rules apply.
    """
    with scratch_space(stats_df.sparkSession) as materialise:
        examples_df = materialise(
            build_labelled_examples(
                stats_df.filter(~fails_base_rules(col)),
                _build_feature_vector(),
                labels_df,
                key,
                label,
            )
        )
        inliers, _ = collect_training_sample(
            examples_df.filter(col("label") == 1), len(RATIOS), n_trees * rows_per_tree
        )
        forest = fit_isolation_forest(inliers, n_trees, rows_per_tree, seed)
        return replace(
            forest,
            threshold=_calibrate_threshold(
                with_score(examples_df, "score", "features", forest.anomaly_scores)
            ),
        )


def fails_base_rules(
    get_stat: Callable[[str], Column | np.ndarray],
) -> Column | np.ndarray:
    """Return whether a text is too short or repetitive to pass at any score. `get_stat` looks up statistics by name."""
    n_words = get_stat("n_words")
    return (n_words < MIN_WORDS) | (
        100 * get_stat("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def fit_isolation_forest(
    features: np.ndarray, n_trees: int, rows_per_tree: int, seed: int
) -> QualityRules:
    """Fit an uncalibrated isolation forest, whose default threshold rejects nothing.

    Each leaf stores its depth plus the expected path length needed to isolate its remaining rows.
    """
    n_samples = min(rows_per_tree, len(features))
    rng = np.random.default_rng(seed)
    if n_samples < 2:
        return QualityRules((), n_samples)

    def grow(
        rows: np.ndarray, bounds: dict[int, tuple[float, float]], depth: int
    ) -> Tree:
        if len(rows) <= 1 or 2**depth >= n_samples:
            return depth + expected_path_length(len(rows))
        feature = int(rng.integers(features.shape[1]))
        lower, upper = bounds.get(feature, (0.0, 1.0))
        threshold = rng.uniform(lower, upper)
        low_mask = rows[:, feature] <= threshold
        low = grow(rows[low_mask], {**bounds, feature: (lower, threshold)}, depth + 1)
        return Split(
            feature,
            threshold,
            low,
            grow(rows[~low_mask], {**bounds, feature: (threshold, upper)}, depth + 1),
        )

    return QualityRules(
        tuple(
            grow(rng.choice(features, n_samples, replace=False), {}, 0)
            for _ in range(n_trees)
        ),
        n_samples,
    )


def expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_rows` rows."""
    return 2.0 * sum(1 / k for k in range(2, n_rows + 1))


def _build_feature_vector() -> Column:
    return feature_vector(shares().values())


def _calibrate_threshold(scored_df: DataFrame) -> float:
    """Return the threshold with the fewest errors, using a fixed-size score histogram aggregated in Spark."""
    score_bin = ceil(col("score") * _THRESHOLD_STEPS).alias("step")
    bad_counts, good_counts = histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for label, bin_index, count in (
        scored_df.groupBy("label", score_bin).count().collect()
    ):
        histogram[label, bin_index] = count
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)
