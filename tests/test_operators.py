"""Test the generic operators against brute-force references on multi-partition input."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from chartlake.operators.baskets import count_co_occurrences, frequent_sets
from chartlake.operators.components import connected_components
from chartlake.operators.dedup import keep_first, keep_last
from chartlake.operators.joins import lookup_join
from chartlake.operators.ordering import number_rows, rank_rows, with_previous
from chartlake.operators.sessions import sessionize
from chartlake.operators.similar_sets import find_similar_pairs
from chartlake.runtime import create_small_table
from tests.support.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed() -> list[tuple]:
    """Return rows with a unique sort position, a heavily skewed key and a low-cardinality score."""
    rng = random.Random(1)
    return [
        (
            position,
            rng.choice(["hot"] * 5 + [None, "", "Hot"]),
            rng.choice([0, 0, 0, 1, 2, 7]),
        )
        for position in sorted(rng.sample(range(-(10**12), 10**12), 500))
    ]


@pytest.fixture
def table(spark, skewed):
    return create_small_table(
        spark, skewed, "place bigint, key string, score int"
    ).repartition(7)


def test_row_numbers_are_contiguous(table, skewed):
    numbered_df = number_rows(table, ["score", desc("place")], "number", after=40)
    sorted_rows = sorted(skewed, key=lambda row: (row[2], -row[0]))
    assert_same_rows(
        numbered_df,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, 41)],
    )
    assert (
        max(
            size
            for _, size in collect_rows(
                numbered_df.groupBy(spark_partition_id()).count()
            )
        )
        < len(skewed) / 4
    )


def test_ties_share_a_rank(table, skewed):
    expected = [
        (*row, 1 + sum(other[2] > row[2] for other in skewed)) for row in skewed
    ]
    assert_same_rows(rank_rows(table, ["score"], "place", "rank"), expected)


def test_lag_crosses_partitions_but_not_groups(table, skewed):
    previous_by_key, expected = {}, []
    for position, key, score in skewed:
        expected.append((position, key, score, previous_by_key.get(key)))
        previous_by_key[key] = position
    assert_same_rows(with_previous(table, ["key"], ["place"], ["place"]), expected)


def test_deduplication_respects_sort_order(table, skewed):
    key_counts = Counter(key for _, key, _ in skewed)
    for deduplicate, rows in ((keep_first, skewed[::-1]), (keep_last, skewed)):
        expected = {
            key: (key, position, score, key_counts[key])
            for position, key, score in rows
        }
        assert_same_rows(
            deduplicate(table, ["key"], ["place"], copies=F.count("*")),
            expected.values(),
        )


def test_lookup_join_is_null_safe_and_distinguishes_null_from_empty(spark):
    keys = [(None, "a"), ("a", None), ("", "a"), (None, None)]
    df = create_small_table(spark, [*keys, ("A", None)], "x string, y string")
    lookup_df = create_small_table(
        spark, [(*key, i) for i, key in enumerate(keys)], "x string, z string, id int"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, {"x": "x", "y": "z"}),
        [*collect_rows(lookup_df), ("A", None, None)],
    )


@pytest.mark.parametrize("block_slots", [1, 5, 1024])
def test_sessions_continue_across_blocks(spark, block_slots):
    rng, events, sessions = random.Random(6), [], []
    for key, count in (("hot", 600), (None, 40)):
        event_time = datetime(1969, 12, 31, 22)
        for i in range(count):
            gap_seconds = rng.choice(
                [0, 0.5, 30, 59.999999, 60, 60, 60, 60.000001, 200]
            )
            event_time += timedelta(seconds=gap_seconds)
            if gap_seconds > 60 or i == 0:
                sessions.append((key, []))
            sessions[-1][1].append(event_time)
            events.append((key, event_time, 1))
    events_df = create_small_table(
        spark, events, "key string, time timestamp_ntz, events int"
    ).repartition(5)
    sessions_df = sessionize(events_df, ["key"], "time", 60, block_slots, events=F.sum)
    assert_same_rows(
        sessions_df, [(key, times[0], times[-1], len(times)) for key, times in sessions]
    )


def test_connected_components_of_chain_hub_and_pairs(spark):
    nodes = random.Random(2).sample(range(10_000), 200)
    chain = nodes[:100]
    hub = nodes[100:180]
    rest = nodes[180:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(node, hub[0]) for node in hub],
        *pairs,
        *pairs,
        (-1, -1),
    ]
    members = {}
    for node, component in collect_rows(
        connected_components(create_small_table(spark, edges, "a bigint, b bigint"))
    ):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, hub, *pairs])
    )
    assert all(component in group for component, group in members.items())


def test_co_occurrences_and_frequent_itemsets(spark):
    rng = random.Random(3)
    items = [f"item {i:02}" for i in range(30)]
    # Five identical 20-item baskets contain about a million frequent itemsets; only the small ones should be returned.
    baskets = [
        sorted(rng.sample(items[15:], rng.randint(0, 8))) for _ in range(150)
    ] + [items[:20]] * 5
    df = create_small_table(
        spark, [(basket,) for basket in baskets], "items array<string>"
    ).repartition(5)
    counts_df = count_co_occurrences(df)
    pairs = Counter(
        pair for basket in baskets for pair in combinations_with_replacement(basket, 2)
    )
    assert_same_rows(counts_df, [(*pair, count) for pair, count in pairs.items()])
    support = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    assert_same_rows(
        frequent_sets(df, counts_df, 5, 4),
        [(list(itemset), n) for itemset, n in support.items() if n >= 5],
    )


@pytest.mark.parametrize(
    ("threshold", "lane_size"), [(Fraction(7, 10), 2), (Fraction(1, 2), 2_000)]
)
def test_jaccard_join_finds_all_pairs_across_set_sizes(spark, threshold, lane_size):
    rng = random.Random(4)
    sets = []
    for size in (0, 1, 2, 3, 4, 7, 10, 17, 28, 39, 40, 41, 45, 57, 58, 60, 80, 100):
        base_tokens = rng.sample(range(150), size)
        for _ in range(14):
            sampled_tokens = rng.sample(
                base_tokens, size - rng.randint(0, (size + 1) // 3)
            )
            tokens = {
                *sampled_tokens,
                *rng.sample(range(150), rng.randint(0, 1 + size // 10)),
            }
            sets.append((rng.choice(["hot", "hot", "other"]), len(sets), tokens))
    expected = [
        (group, left_id, right_id, len(a & b) / len(a | b))
        for (group, left_id, a), (other_group, right_id, b) in combinations(sets, 2)
        if group == other_group and a and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    rows = [(*key, list(tokens)) for *key, tokens in sets]
    df = create_small_table(spark, rows, "owner string, name int, words array<int>")
    assert_same_rows(
        find_similar_pairs(df, "owner", "name", "words", threshold, lane_size), expected
    )
