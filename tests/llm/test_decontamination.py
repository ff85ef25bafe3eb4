"""Tests for benchmark matching, checked against a dynamic programming edit distance reference."""

import re
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm import decontamination
from chartlake.llm.decontamination import (
    SegmentIndex,
    drop_contaminated,
    myers_search,
    with_benchmark_matches,
)
from chartlake.llm.jobs import benchmark_leaks
from chartlake.runtime import create_small_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.calls import count_calls
from tests.support.compare import load, collect_rows
from tests.support.plans import get_physical_plan


def find_closest_substring(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def items(spark, texts: list):
    return create_small_table(spark, enumerate(texts), "item_id bigint, text string")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_myers_search_matches_reference(pattern, text):
    assert myers_search(pattern, text) == find_closest_substring(pattern, text)


def test_segment_index_finds_all_matches_within_max_edit_distance():
    rng = Random(1)
    patterns = [rng.choices("abc", k=rng.randint(4, 16)) for _ in range(40)]
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(150)]
    block = pa.table({"item_id": range(40), "text": [*map(" ".join, patterns)]})
    actual = SegmentIndex(block, edit_percent=25, min_item_words=4).matches(
        pa.array(map(" ".join, texts))
    )
    closest = [
        [
            (item_id, *find_closest_substring(pattern, text))
            for item_id, pattern in enumerate(patterns)
        ]
        for text in texts
    ]
    expected = [
        [match for match in matches if match[1] <= len(patterns[match[0]]) // 4]
        for matches in closest
    ]
    assert (
        list(map(sorted, actual)) == expected and 500 < sum(map(len, expected)) < 5500
    )


def test_item_matches_at_max_edit_distance_but_not_beyond():
    item = [f"word{i}" for i in range(20)]
    index = SegmentIndex(
        pa.table({"item_id": [7], "text": [" ".join(item)]}),
        edit_percent=20,
        min_item_words=8,
    )
    passages = [
        [*item[:5], *["new"] * num_edits, *item[5 + substitute * num_edits :]]
        for num_edits in (4, 5)
        for substitute in (0, 1)
    ]
    actual = index.matches(
        pa.array(
            " ".join(["far"] * 99 + passage + ["far"] * 99) for passage in passages
        )
    )
    assert actual == [[(7, 4, 123)], [(7, 4, 119)], [], []]


def test_shared_phrase_does_not_trigger_comparison_with_every_item(monkeypatch):
    phrase = "Which of the following is true?"
    questions = [f"{phrase} {generate_prose(seed, 30)}" for seed in range(2000)]
    index = SegmentIndex(
        pa.table({"item_id": range(2000), "text": questions}),
        edit_percent=20,
        min_item_words=8,
    )
    clean = [
        f"{generate_prose(5000 + seed, 200)} {phrase} {generate_prose(6000 + seed, 200)}"
        for seed in range(50)
    ]
    calls = count_calls(monkeypatch, decontamination, "myers_search")
    *clean_matches, contaminated_matches = index.matches(
        pa.array([*clean, f"{clean[0]} {apply_random_edits(questions[9], 6, 0)}"])
    )
    assert not any(clean_matches) and [
        item_id for item_id, *_ in contaminated_matches
    ] == [9]
    assert calls["myers_search"] < len(questions) * len(clean) / 10_000


def test_detects_perturbed_items_across_blocks_and_keeps_clean_documents(spark):
    question = "Große " + generate_prose(1, 39)
    other_question = generate_prose(2, 20)
    cjk_question = "下列哪一项是正确的答案"
    benchmark = items(
        spark, [question, other_question, cjk_question, None, "", "Two words"]
    )
    contaminated = [
        f"{generate_prose(3, 50)} {apply_random_edits(question, 8, 0)} {generate_prose(4, 50)}",
        re.sub("[,.]", " ¿", question.upper()),
        f"{generate_prose(5, 400_000)}\n{other_question} {question} {question}",
        f"问题：{cjk_question}？",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(question.split()[:30]),
        " ".join(question.split()[::-1]),
    ]
    docs = with_conflicting_columns(
        documents(spark, contaminated + clean), "matches row item_id"
    )
    result = with_benchmark_matches(docs, benchmark.union(benchmark), block_bytes=300)
    matched_ids = [
        [match["item_id"] for match in row[1]]
        for row in sorted(collect_rows(result.select("doc_id", "matches")))
    ]
    assert matched_ids == [[0], [0], [0, 1], [2], *[[]] * len(clean)]

    decontaminated = drop_contaminated(docs.union(docs), benchmark)
    assert decontaminated.dtypes == docs.dtypes
    assert sorted(decontaminated.toArrow()["doc_id"].to_pylist()) == sorted(
        2 * [*range(4, 4 + len(clean))]
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(
        contaminated + clean
    )


def test_sample_corpus_is_searched_without_shuffle(spark, sample_dir):
    benchmark_texts = [row.text.casefold() for row in load(sample_dir, "benchmark")]
    result = benchmark_leaks(spark, sample_dir)
    texts = {row.doc_id: row.text.casefold() for row in load(sample_dir, "documents")}
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }
    flagged_ids = {row.doc_id for row in result.collect() if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
    assert "Exchange" not in get_physical_plan(result)
