"""Interpretable quality classifier: a generalised additive model with pairwise interactions (Lou et al., 2013).

The log-odds of good quality are a sum of lookup tables, one per feature and one per selected feature pair.
Cyclic boosting updates the tables round-robin, adding to each a shallow tree fitted on that table's features.
"""

from dataclasses import dataclass
from itertools import combinations
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import log1p

from chartlake.llm.learning import (
    feature_vector,
    build_labelled_examples,
    collect_training_sample,
    with_score,
)
from chartlake.llm.text_stats import ratio, shares
from chartlake.llm.trees import (
    Binning,
    fit_tree,
    predict,
    prior_log_odds,
    probability,
    residuals,
)
from chartlake.runtime import scratch_space

# Feature indices of a model term: one for a main effect, two for an interaction.
Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted additive model. `tables[term]` holds the log-odds that each bin or bin pair adds to `intercept`."""

    binning: Binning
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.binning.apply(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[:, feature] for feature in term)]
        return probability(log_odds)

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Add a `score` column in [0, 1] to a DataFrame that has the `with_text_stats` columns.

        The score depends only on the text, so duplicate rows score the same. Empty input gives empty output.
        Null text is scored as empty text, and values outside the training range (e.g. from a very long text) fall
        into the outermost bins. An existing `score` column is overwritten.
        """
        return with_score(
            stats_df,
            "score",
            feature_vector(quality_features().values()),
            self.probabilities,
        )


def quality_features() -> dict[str, Column]:
    """Return the model's feature expressions by name, in feature index order."""
    return {
        **shares(),
        "single_word_share": ratio("n_single_words", "n_words"),
        "sentence_ends_per_word": ratio("n_sentence_ends", "n_words"),
        "lines_per_word": ratio("n_lines", "n_words"),
        "log_words": log1p("n_words"),
    }


def fit_quality_classifier(
    stats_df: DataFrame,
    labels_df: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    max_rows: int = 100_000,
) -> AdditiveModel:
    """Fit the classifier on at most `max_rows` labelled rows of `stats_df`, which has the `with_text_stats` columns.

    Rows with a null key or label are ignored. If there are no labelled rows, every score is 0.5.
    """
    features = quality_features().values()
    with scratch_space(stats_df.sparkSession) as materialise:
        examples_df = materialise(
            build_labelled_examples(
                stats_df, feature_vector(features), labels_df, key, label
            )
        )
        return fit_additive_model(
            *collect_training_sample(examples_df, len(features), max_rows)
        )


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    max_bins: int = 32,
    n_pairs: int = 5,
    cycles: int = 30,
    rate: float = 0.1,
) -> AdditiveModel:
    """Boost the main effects, then the `n_pairs` interactions that best explain the residuals."""
    binning = Binning.fit(features, max_bins)
    intercept = prior_log_odds(labels)
    bins = binning.apply(features)
    log_odds = np.full(len(labels), intercept)
    tables: dict[Term, np.ndarray] = {}

    def fit_term(
        term: Term, grads: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit a shallow tree to the term's residual histogram and return its lookup table and per-row predictions."""
        shape = [len(binning.edges[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index(
            [bins[:, feature] for feature in term], shape
        )
        histograms = (
            np.bincount(cell_indices, values, prod(shape)).reshape(shape)
            for values in grads
        )
        table = (
            _fit_interval_tree(*histograms)
            if len(term) == 1
            else _fit_quadrant_tree(*histograms)
        )
        return table, table.ravel()[cell_indices]

    def boost(terms: list[Term]) -> None:
        for term in terms * cycles:
            table, predictions = fit_term(term, residuals(labels, log_odds))
            tables[term] = tables.get(term, 0.0) + rate * table
            log_odds[:] += rate * predictions

    feature_ids = range(features.shape[1])
    boost([(feature,) for feature in feature_ids])
    grads = residuals(labels, log_odds)
    boost(
        sorted(
            combinations(feature_ids, 2),
            key=lambda pair: -(fit_term(pair, grads)[1] * grads[0]).sum(),
        )[:n_pairs]
    )
    return AdditiveModel(binning, intercept, tables)


def _fit_interval_tree(targets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Split one feature's bins into up to four intervals and return the Newton step for each bin."""
    bins = np.arange(len(targets))[:, None]
    return predict(fit_tree(bins, targets, weights, depth=2), bins)


def _fit_quadrant_tree(targets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Split a feature pair's bins into four quadrants and return the Newton step for each cell.

    The two splits are chosen jointly, because in a pure interaction neither has any gain on its own.
    """

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        both_low = histogram.cumsum(axis=0).cumsum(axis=1)
        first_low = both_low[:, -1:] - both_low
        second_low = both_low[-1:] - both_low
        return np.array(
            [
                [both_low, first_low],
                [second_low, both_low[-1, -1] - both_low - first_low - second_low],
            ]
        )

    steps = sum_quadrants(targets) / (sum_quadrants(weights) + 1)
    row_split, col_split = np.unravel_index(
        (steps * sum_quadrants(targets)).sum(axis=(0, 1)).argmax(), targets.shape
    )
    rows, cols = np.indices(targets.shape)
    return steps[
        (rows > row_split).astype(int),
        (cols > col_split).astype(int),
        row_split,
        col_split,
    ]
