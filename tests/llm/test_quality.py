"""Tests that compare text statistics with brute force and evaluate both quality models on held-out rows."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from chartlake.llm.jobs import quality_scores, quality_verdicts
from chartlake.llm.learning import collect_training_sample
from chartlake.llm.quality_classifier import fit_additive_model, fit_quality_classifier
from chartlake.llm.quality_rules import (
    expected_path_length,
    fit_quality_rules,
    fit_isolation_forest,
)
from chartlake.llm.text_stats import count_texts, with_text_stats
from chartlake.runtime import create_small_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support.compare import assert_same_rows, load, collect_rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXTS = [
    (
        generate_prose(seed, 60 + seed)
        if seed % 5
        else generate_low_quality_text(seed, 60 + seed)
    )
    for seed in range(300)
]


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def stats(spark):
    return with_text_stats(documents(spark, TEXTS))


@pytest.fixture(scope="module")
def labels(spark):
    """Labels for the first half of the texts, plus duplicate, null and unmatched rows."""
    rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(150)] + [
        (1, 1),
        (200, None),
        (None, 0),
        (999, 0),
    ]
    return create_small_table(spark, rows, "doc_id bigint, quality int")


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab É|\n\t\xa0", max_size=40), min_size=1, max_size=6)
)
def test_counts_respect_document_boundaries(texts):
    counts = count_texts(pa.array(["before", *texts], pa.string())[1:])
    assert list(zip(*[counts[name] for name in BASE_METRICS])) == list(
        map(base_counts, texts)
    )


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 400_000) * 2, "x" * 3_000_000]
    text_stats = with_text_stats(
        with_conflicting_columns(documents(spark, texts), "n_words")
    )
    assert_same_rows(
        text_stats.select("doc_id", *BASE_METRICS),
        [(doc_id, *base_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_invalid_utf8_counts_as_replacement_characters(spark):
    invalid_utf8 = spark.range(1).select(lit(b"a\xffb c").cast("string").alias("text"))
    assert collect_rows(with_text_stats(invalid_utf8).select(*BASE_METRICS)) == [
        base_counts("a\ufffdb c")
    ]


def test_verdicts_match_base_rules_and_labels(spark, sample_dir):
    texts = {row.doc_id: row.text for row in load(sample_dir, "documents")}
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in verdicts.items()} == {
        doc_id: base_counts(text) for doc_id, text in texts.items()
    }
    for row in verdicts.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_labels = [
        label
        for label in load(sample_dir, "labels")
        if not verdicts[label.doc_id].base_failed
    ]
    assert (
        np.mean([verdicts[label.doc_id].kept == label.quality for label in eval_labels])
        >= 0.99
    )


def test_isolation_forest_drops_unseen_low_quality_docs_and_preserves_columns(
    spark, stats, labels
):
    docs = with_conflicting_columns(
        documents(spark, [*TEXTS, *EDGE_CASE_TEXTS, generate_prose(7, 30_000)]),
        "kept row n_words anomaly_score",
    )
    filtered = fit_quality_rules(stats, labels).filter(
        docs.union(docs.filter("doc_id = 1"))
    )
    expected_ids = [
        1,
        *(doc_id for doc_id in range(300) if doc_id % 5),
        300 + len(EDGE_CASE_TEXTS),
    ]
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.drop("text"), [(doc_id, *["mine"] * 4) for doc_id in expected_ids]
    )


def test_outliers_have_higher_anomaly_scores():
    inliers = np.random.default_rng(1).uniform(0.4, 0.5, (500, 3)) * [1, 1, 0]
    forest = fit_isolation_forest(inliers, 50, 64, seed=0)
    outliers = np.array([[0.9, 0.45, 0], [0.45, 0.45, 0.5]])
    assert forest.anomaly_scores(outliers).min() > forest.anomaly_scores(inliers).max()
    assert [expected_path_length(n_rows) for n_rows in (0, 1, 2)] == [0, 0, 1]


def test_empty_labels_fall_back_to_base_rules_and_neutral_scores(stats, labels):
    verdicts = fit_quality_rules(stats, labels.limit(0)).judge(stats)
    assert verdicts.filter(col("kept") == col("base_failed")).isEmpty()
    assert collect_rows(
        fit_quality_classifier(stats, labels.limit(0))
        .score(stats)
        .select("score")
        .distinct()
    ) == [(0.5,)]


def test_classifier_accuracy_on_held_out_documents(spark, sample_dir):
    scored = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert len(scored) == len(load(sample_dir, "documents"))
    for row in scored.values():
        assert row.held_out == (
            zlib.crc32(b"%d" % row.doc_id) % 4 == 2
        ) and row.predicted == (row.score >= 0.7)
    held_out = [
        label for label in load(sample_dir, "labels") if scored[label.doc_id].held_out
    ]
    assert (
        np.mean([scored[label.doc_id].predicted == label.quality for label in held_out])
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(flip_held_out: bool) -> list[tuple]:
        label_rows = [
            (
                doc_id,
                int(
                    (doc_id % 5 > 0)
                    ^ (flip_held_out and zlib.crc32(b"%d" % doc_id) % 4 == 2)
                ),
                0,
            )
            for doc_id in range(100)
        ]
        docs = [
            (doc_id, text, None, None, None) for doc_id, text in enumerate(TEXTS[:100])
        ]
        return collect_rows(
            quality_scores(
                spark,
                write_corpus(
                    tmp_path_factory.mktemp("c"), documents=docs, labels=label_rows
                ),
            )
        )

    assert_same_rows(
        compute_scores(flip_held_out=True), compute_scores(flip_held_out=False)
    )


def test_classifier_scores_all_edge_case_texts(spark, stats, labels):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "x" * 3_000_000, TEXTS[201], TEXTS[201]]),
        "score features label",
    )
    scored = fit_quality_classifier(
        with_conflicting_columns(stats, "key label features"), labels
    ).score(with_text_stats(docs))
    scores = [
        score for _, score in sorted(collect_rows(scored.select("doc_id", "score")))
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] == scores[-2] > 0.7
    )


def test_additive_model_learns_pairwise_feature_interactions():
    features = np.random.default_rng(2).random((4000, 4))
    labels = (features[:, 1] > 0.4) ^ (features[:, 3] > 0.6)

    def compute_accuracy(n_pairs: int) -> float:
        model = fit_additive_model(
            features[:3000], labels[:3000].astype(float), n_pairs=n_pairs, cycles=100
        )
        assert ((1, 3) in model.tables) == bool(n_pairs)
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    assert compute_accuracy(n_pairs=0) < 0.75 and compute_accuracy(n_pairs=1) > 0.93


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    examples = spark.range(5000).select(
        array(col("id").cast("double")).alias("features"), lit(1).alias("label")
    )
    first, second = (
        collect_training_sample(examples.repartition(n_partitions), 1, 200)[0]
        for n_partitions in (1, 7)
    )
    assert first.shape == (200, 1) and (first == second).all()
