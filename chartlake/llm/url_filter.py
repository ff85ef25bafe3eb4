"""Classify URLs with block and allow rules, falling back to gradient-boosted trees on lexical features."""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    log2,
    lower,
    nvl,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from chartlake.llm.learning import feature_vector, collect_training_sample, with_score
from chartlake.llm.trees import (
    Binning,
    Tree,
    fit_tree,
    predict,
    prior_log_odds,
    probability,
    residuals,
)
from chartlake.runtime import scratch_space

# Number of hash slots for suffix counts. Bounds the model size regardless of the number of sites.
SUFFIX_SLOTS = 2**16
# Pseudo-count that smooths each suffix's block rate towards the global rate.
_PRIOR_WEIGHT = 20


class Rule(NamedTuple):
    """Rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class SuffixStatistics:
    """Counts of labelled URLs per hashed suffix, indexed as `counts[kind, slot, label]`."""

    counts: np.ndarray

    def expand(self, vectors: np.ndarray) -> np.ndarray:
        """Replace each vector's trailing suffix slots with their log frequencies and smoothed block rates.

        Counts are decremented by one to prevent target leakage from suffixes seen only once.
        """
        n_kinds = len(self.counts)
        counts = np.maximum(
            self.counts[np.arange(n_kinds), vectors[:, -n_kinds:].astype(int)] - 1, 0
        )
        totals = counts.sum(axis=2)
        global_rate = self.counts[:, :, 1].sum() / max(self.counts.sum(), 1)
        block_rates = (counts[:, :, 1] + _PRIOR_WEIGHT * global_rate) / (
            totals + _PRIOR_WEIGHT
        )
        return np.hstack([vectors[:, :-n_kinds], np.log1p(totals), block_rates])


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    binning: Binning
    intercept: float
    rate: float
    trees: tuple[Tree, ...]

    def block_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        bins = self.binning.apply(self.suffixes.expand(vectors))
        return probability(
            self.intercept + self.rate * sum(predict(tree, bins) for tree in self.trees)
        )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule`, the model's `block_score` and the `verdict`, without a shuffle.

    Block rules take precedence over allow rules of equal length. A null URL, or one without `://`, gets an empty host
    and path and falls back to the model, which blocks only scores strictly above `threshold`. URLs are never
    truncated, duplicate rows are preserved, empty input gives empty output, and existing columns with any of the added
    names are overwritten.

    The rules are embedded in the query plan, which suits manually curated lists of up to a few thousand entries.
    """
    scored_df = with_score(
        with_host_and_path(df, url_col),
        "block_score",
        _build_feature_vector(url_col),
        model.block_probabilities,
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    with_rule_df = scored_df.withColumn("rule", _longest_matching_rule(rules))
    return with_rule_df.withColumns(
        {
            "rule": concat("rule.host", "rule.path"),
            "verdict": nvl("rule.verdict", model_verdict),
        }
    )


def fit_url_model(
    labelled_df: DataFrame,
    url_col: str = "url",
    label: str = "blocked",
    max_rows: int = 50_000,
    n_trees: int = 40,
    depth: int = 4,
    rate: float = 0.25,
) -> UrlModel:
    """Count suffixes over all labelled URLs, then fit gradient-boosted trees on at most `max_rows` of them.

    The `label` column is true or 1 for a URL to block; rows with a null label are ignored. If there are no labelled
    rows, every score is 0.5, which is allowed at the default threshold.
    """
    train_df = labelled_df.select(
        col(url_col).alias("url"), col(label).cast("int").alias("label")
    )
    train_df = with_host_and_path(train_df.filter(col("label").isin(0, 1)))
    with scratch_space(labelled_df.sparkSession) as materialise:
        examples_df = materialise(
            train_df.select(
                xxhash64("url").alias("key"),
                _build_feature_vector("url").alias("features"),
                "label",
            )
        )
        vectors, labels = collect_training_sample(
            examples_df, len(lexical_features("url")) + len(suffixes()), max_rows
        )
        suffix_stats = _count_suffixes(examples_df)
    features = suffix_stats.expand(vectors)
    binning = Binning.fit(features, 64)
    intercept = prior_log_odds(labels)
    trees = []
    bins = binning.apply(features)
    log_odds = np.full(len(labels), intercept)
    for _ in range(n_trees):
        trees.append(fit_tree(bins, *residuals(labels, log_odds), depth))
        log_odds += rate * predict(trees[-1], bins)
    return UrlModel(suffix_stats, binning, intercept, rate, tuple(trees))


def with_host_and_path(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the ASCII-lowercased `host` (from the first `://` up to `/`, `?` or `#`) and the `path` that follows it."""
    host, path = (
        regexp_extract(nvl(url_col, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def lexical_features(url_col: str) -> dict[str, Column]:
    """Return the model's features by name, excluding suffix statistics. Requires the `host` and `path` columns."""
    url = nvl(url_col, lit(""))
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "query_length": length(query),
        "path_depth": _count_matches(path, "/[^/]"),
        "host_depth": _count_matches(host, r"\."),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": try_divide(_count_matches(url, "[0-9]"), length(url)),
        "host_digit_ratio": try_divide(_count_matches(host, "[0-9]"), length(host)),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": _count_matches(query, "[^&]+"),
        "escapes": _count_matches(url, "[%@]"),
    }


def suffixes() -> dict[str, Column]:
    file_name = substring_index("path", "/", -1)
    return {
        "top_level_domain": substring_index("host", ".", -1),
        "domain": substring_index("host", ".", -2),
        "subdomain": substring_index("host", ".", -3),
        "file_extension": when(
            file_name.contains("."), lower(substring_index(file_name, ".", -1))
        ),
    }


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""
    distinct_chars = array_remove(array_distinct(split(text, "")), "")
    probs = transform(
        distinct_chars, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(probs, lit(0.0), lambda acc, p: acc - p * log2(p))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _build_feature_vector(url_col: str) -> Column:
    slots = [
        pmod(xxhash64(suffix), lit(SUFFIX_SLOTS)) for suffix in suffixes().values()
    ]
    return feature_vector([*lexical_features(url_col).values(), *slots])


def _count_suffixes(examples_df: DataFrame) -> SuffixStatistics:
    n_kinds = len(suffixes())
    slots_df = examples_df.select(
        posexplode(F.slice("features", -n_kinds, n_kinds)).alias("kind", "slot"),
        "label",
    )
    table = slots_df.groupBy("kind", col("slot").cast("int"), "label").count().toArrow()
    *indices, totals = (column.to_numpy() for column in table.columns)
    counts = np.zeros((n_kinds, SUFFIX_SLOTS, 2), np.int64)
    counts[tuple(indices)] = totals
    return SuffixStatistics(counts)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return get(
        F.filter(
            from_json(
                lit(json.dumps([rule._asdict() for rule in sorted_rules])), schema
            ),
            matches_url,
        ),
        0,
    )
