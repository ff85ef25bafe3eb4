"""Chart recommendations keep intermediate row counts linear in the placements and break ties by chart popularity."""

import random
from collections import Counter

import numpy as np
import pytest

from chartlake.models import suggestions
from tests.support.made_up import write_tables
from tests.support.plans import get_max_operator_rows


def test_scores_are_summed_in_blocks_without_row_explosion(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    # The last artist shares no chart with anyone, so all of their scores are equal.
    charts_by_artist = {
        artist: set(rng.sample(range(40), 6)) for artist in range(200)
    } | {200: {40}}
    placements = [
        (artist, chart)
        for artist, charts in charts_by_artist.items()
        for chart in charts
    ]
    tables = {
        "served_charts": [(chart, f"Chart{chart}", *[""] * 6) for chart in range(41)],
        "served_entries": [(chart, f"Chart{chart} 1") for chart in range(41)],
        "served_albums": [
            (5 * artist + 1, "Hits", artist, "Ana", "1951")
            for artist in charts_by_artist
        ],
        "served_facts": [
            (fact, 5 * artist + 1, chart, "1")
            for fact, (artist, chart) in enumerate(placements)
        ],
    }
    monkeypatch.setattr(suggestions, "_BLOCK_SCORES", 2000, raising=False)
    recommendations = suggestions.recommend_charts(
        spark, write_tables(tmp_path, tables)
    )
    actual = sorted(recommendations.collect())

    co_counts, expected = (
        Counter(
            (a, b)
            for charts in charts_by_artist.values()
            for a in charts
            for b in charts
        ),
        [],
    )
    for artist, seen in charts_by_artist.items():
        scores = {
            b: sum(co_counts[a, b] / co_counts[a, a] for a in seen) / len(seen)
            for b in range(41)
            if b not in seen
        }
        top_charts = sorted(
            scores,
            key=lambda chart: (
                -round(scores[chart], 9),
                -co_counts[chart, chart],
                chart,
            ),
        )[:5]
        expected += [
            (artist, rank, chart, scores[chart])
            for rank, chart in enumerate(top_charts, start=1)
        ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-9
    )
    assert len(actual) <= get_max_operator_rows(recommendations) <= len(placements)


def test_top_candidates_include_scores_that_may_tie_after_rounding():
    scores = np.array(
        [
            [0.3, 0.1 + 0.2, 0.2, 0.9],
            [0.0, 0.0, 0.0, 0.0],
            [-np.inf, -np.inf, 0.0, -np.inf],
        ]
    )
    assert sorted(zip(*suggestions._top_score_candidates(scores, 2))) == [
        (0, 0),
        (0, 1),
        (0, 3),
        (1, 0),
        (1, 1),
        (2, 2),
    ]
    assert len(suggestions._top_score_candidates(scores, 5)[0]) == 9
