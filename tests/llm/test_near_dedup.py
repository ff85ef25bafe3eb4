"""Tests that compare near-duplicate groups and SuperMinHash signatures with brute-force implementations."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chartlake.llm.jobs import near_duplicates
from chartlake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from chartlake.llm.superminhash import (
    EMPTY_SLOT,
    ShingleSets,
    SimilarityConfig,
    compute_band_keys,
    encode_slot_value,
    compute_permutation_params,
    compute_signatures,
)
from chartlake.llm.union_find import find_connected_components
from chartlake.llm.words import GOLDEN_GAMMA
from chartlake.runtime import create_small_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, load, collect_rows


def brute_force_groups(
    texts: dict[int, str | None], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
        } - {""}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if 100 * min(len(shingles[a]), len(shingles[b])) >= threshold_pct * max(
            len(shingles[a]), len(shingles[b]), 1
        ):
            shared = len(shingles[a] & shingles[b])
            if 100 * shared >= threshold_pct * (
                len(shingles[a]) + len(shingles[b]) - shared
            ):
                groups.update(
                    dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
                )
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def make_overlapping_sets(n_pairs: int, shared: int, own: int) -> ShingleSets:
    """Build pairs of shingle sets: row 2i has `shared` elements, and row 2i + 1 has those plus `own` more."""
    texts = [
        " ".join(f"{pair}.{n}" for n in range(size))
        for pair in range(n_pairs)
        for size in (shared, shared + own)
    ]
    return ShingleSets.of(pa.array(texts), 1)


def test_groups_match_brute_force_on_sample_corpus(spark, sample_dir):
    expected = brute_force_groups(
        {row.doc_id: row.text for row in load(sample_dir, "documents")}, 3, 85
    )
    assert sum(not is_canonical for *_, is_canonical in expected) > 50
    assert_same_rows(near_duplicates(spark, sample_dir), expected)


def test_groups_match_brute_force_on_edge_cases_with_small_blocks(
    spark, like_a_cluster
):
    chain = [generate_prose(1, 200)]
    long_text = generate_prose(2, 150_000)
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], 3, step))
    # Subclusters derived from one text: members are similar to each other but too far from the main cluster's centre.
    subclusters = [
        apply_random_edits(
            apply_random_edits(generate_prose(3, 150), 4, seed // 3), 1, 100 + seed
        )
        for seed in range(60)
    ]
    variants = [
        apply_random_edits(generate_prose(3, 150), seed % 6, 200 + seed)
        for seed in range(90)
    ]
    templated = [
        f"{generate_prose(4, 100)} {generate_prose(300 + seed, 2 + seed)}"
        for seed in range(60)
    ]
    texts = [
        *subclusters,
        *chain[::-1],
        *variants,
        *templated,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        apply_random_edits(long_text, 50, 0),
    ]
    groups = find_near_duplicate_groups(documents(spark, texts), block_shingles=2000)
    assert_same_rows(groups, brute_force_groups(dict(enumerate(texts)), 5, 80))


def test_threshold_is_inclusive_and_first_row_per_group_is_kept(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [
        (-5, words),
        (7, words[:80]),
        (8, words[21:]),
        (8, words[21:]),
        (None, words),
        (9, []),
        (10, []),
    ]
    docs = create_small_table(
        spark,
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows],
        "doc_id bigint, text string",
    )
    docs = with_conflicting_columns(docs, "id size kept count component_id digest")
    deduplicated = drop_near_duplicates(docs, SimilarityConfig(shingle_words=1))
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (-5, 8, None, 9, 10)],
    )


def test_early_termination_does_not_change_signatures():
    shingle_sets = ShingleSets.of(
        pa.array([generate_prose(size, size) for size in (0, 1, 2, 9, 80, 2000)]), 1
    )
    slots = 53
    for hashes, signature in zip(
        shingle_sets.each(), compute_signatures(shingle_sets, slots), strict=True
    ):
        expected = np.full(slots, EMPTY_SLOT)
        start, stride, fraction = compute_permutation_params(hashes, slots)
        for rank in range(slots):
            np.minimum.at(
                expected,
                (start + rank * stride) % slots,
                encode_slot_value(rank, fraction),
            )
            fraction = fraction * GOLDEN_GAMMA
        assert (signature == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    signatures = compute_signatures(make_overlapping_sets(2000, shared=30, own=20), 127)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.005)
    assert estimates.var() < 0.65 * (0.6 * 0.4 / 127)


@pytest.mark.parametrize("own", [1, 3, 20])
def test_pairs_at_threshold_share_an_lsh_band(own):
    band_keys = compute_band_keys(
        make_overlapping_sets(5000, shared=4 * own, own=own), SimilarityConfig()
    )
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()


def test_union_find_merges_components_across_batches(spark, like_a_cluster, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    edges = [(node, node + 1) for node in range(120) if node != 60]
    components = dict(
        collect_rows(
            find_connected_components(
                create_small_table(spark, edges, "a bigint, b bigint")
            )
        )
    )
    assert [
        len({components[node] for node in nodes})
        for nodes in (range(61), range(61, 121), range(121))
    ] == [1, 1, 2]
