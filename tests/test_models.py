"""Evaluate models on held-out data or against brute-force references, and check for data leakage."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chartlake.analytics.chart_graph import chart_album_authority
from chartlake.models.markets import cluster_artist_markets
from chartlake.models.release_year import estimate_years, impute_release_year
from chartlake.models.suggestions import recommend_charts, similar_artists
from chartlake.models.top_position import predict_top_position, score_top_positions
from chartlake.operators.neighbors import nearest_neighbors
from chartlake.runtime import create_small_table
from chartlake.sources.tables import read_latest_run
from chartlake.specs import expand
from chartlake.star import Star
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.made_up import write_tables


def placings(data_dir: str) -> pd.DataFrame:
    query = "WITH $placings SELECT * FROM placings LEFT JOIN $catalog USING (chart)"
    return run_sql(expand(query), data_dir).to_pandas(types_mapper=pd.ArrowDtype)


def count_matrix(pdf: pd.DataFrame, index: str, columns: str) -> pd.DataFrame:
    return pdf.groupby([index, columns]).size().unstack(fill_value=0)


def reference_hub_scores(data_dir: str, iterations: int) -> list[tuple]:
    adjacency = count_matrix(placings(data_dir), "album_id", "chart").clip(upper=1)
    charts = pd.Series(1.0, adjacency.columns)
    for _ in range(iterations):
        albums = adjacency @ charts / (adjacency @ charts).sum()
        charts = albums @ adjacency / (albums @ adjacency).sum()
    return [(album, None, score) for album, score in albums.items()] + [
        (None, *chart) for chart in charts.items()
    ]


def compute_recall(
    neighbors: list[tuple], counts: pd.DataFrame, tolerance: float
) -> float:
    """Return recall@5, where a hit scores at least the true fifth-highest similarity minus `tolerance`."""
    unit_vectors = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = pd.DataFrame(
        unit_vectors @ unit_vectors.T * (1 - np.eye(len(unit_vectors))),
        counts.index,
        counts.index,
    )
    top_scores = {
        artist: sorted(row[row > 0])[-5:]
        for artist, row in zip(cosines.index, cosines.to_numpy())
    }
    scores_by_artist = defaultdict(list)
    for artist, neighbor, similarity, rank in sorted(neighbors, key=lambda row: row[3]):
        assert (
            similarity == pytest.approx(cosines.at[artist, neighbor]) and similarity > 0
        )
        scores_by_artist[artist].append(similarity)
        assert rank == len(scores_by_artist[artist]) <= 5 and similarity == min(
            scores_by_artist[artist]
        )
    hits = sum(
        similarity >= top_scores[artist][0] - tolerance
        for artist, _, similarity, _ in neighbors
    )
    return hits / sum(map(len, top_scores.values()))


def test_authority_scores(spark, data_dir):
    assert_same_rows(
        chart_album_authority(spark, data_dir), reference_hub_scores(data_dir, 20)
    )


def test_neighbors_within_one_block_are_exact(spark, data_dir):
    counts = count_matrix(placings(data_dir), "artista_id", "chart")
    assert (
        compute_recall(collect_rows(similar_artists(spark, data_dir)), counts, 1e-9)
        == 1
    )


def test_neighbor_recall_across_multiple_blocks(spark, sample_dir):
    counts = count_matrix(placings(sample_dir), "artista_id", "chart")
    nonzero_entries = [(*key, n) for key, n in counts.stack().items() if n]
    weights_df = create_small_table(
        spark, nonzero_entries, "who bigint, what string, n int"
    )
    assert (
        compute_recall(
            collect_rows(
                nearest_neighbors(weights_df, "who", "what", "n", 5, block_size=64)
            ),
            counts,
            0.05,
        )
        >= 0.9
    )


def test_similar_artists_recall_when_input_exceeds_block_size(spark, tmp_path):
    rng = np.random.default_rng(1)
    base_charts = np.repeat(rng.integers(60, size=3000), 8)
    charts = (base_charts + rng.geometric(0.35, len(base_charts))) % 60
    tables = {
        "served_albums": [
            (artist, "Hits", artist, None, None) for artist in range(3000)
        ],
        "served_entries": [(chart, f"Chart {chart} 1") for chart in range(60)],
        "served_facts": [
            (i, i // 8, int(chart), "1") for i, chart in enumerate(charts)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    counts = count_matrix(placings(data_dir), "artista_id", "chart")
    assert (
        compute_recall(collect_rows(similar_artists(spark, data_dir)), counts, 0.05)
        >= 0.99
    )


def test_top_position_model_meets_auc_threshold(spark, sample_dir):
    scored = predict_top_position(spark, sample_dir).toPandas()
    held_out = scored[scored.data_split == "test"]
    positives, negatives = (
        held_out.probability[held_out.is_top == label].to_numpy()
        for label in (True, False)
    )
    assert (
        len(held_out) >= 200
        and (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.7
    )


def test_top_position_scores_depend_only_on_chart_entries_and_training_labels(
    spark, odd_dir
):
    bronze_df = read_latest_run(spark, odd_dir, "bronze_rows")
    scored = score_top_positions(bronze_df).join(bronze_df, "row_id").toPandas()
    assert len(scored) == bronze_df.count() and scored.probability.between(0, 1).all()
    assert (
        scored.groupby(scored.entradas_nas_paradas.fillna(""))
        .probability.nunique()
        .max()
        == 1
    )
    assert set(scored.data_split[scored.is_top.isna()]) == {"unlabelled"}
    relabelled_df = bronze_df.withColumn(
        "posicao", when(col("row_id") % 5 == 0, "1").otherwise(col("posicao"))
    )
    rescored_df = score_top_positions(relabelled_df)
    assert_same_rows(
        rescored_df.select("row_id", "probability"),
        zip(scored.row_id, scored.probability),
    )
    single_class_df = score_top_positions(bronze_df.withColumn("posicao", lit("9")))
    assert 0 < single_class_df.agg(F.max("probability")).first()[0] < 0.1


def test_release_year_model_beats_median_baseline(spark, sample_dir):
    albums = impute_release_year(spark, sample_dir).toPandas()
    training, held_out = (
        albums[albums.data_split == split] for split in ("train", "test")
    )
    baseline_mae = (held_out.release_year - training.release_year.median()).abs().mean()
    assert (
        len(held_out) >= 200
        and (held_out.release_year - held_out.predicted_year).abs().mean()
        <= 0.75 * baseline_mae
    )


def test_release_year_model_ignores_held_out_labels(spark, odd_dir):
    star = Star.served(spark, odd_dir)
    albums = estimate_years(star).toPandas()
    training_years = albums.release_year[albums.data_split == "train"]
    assert sorted(albums.album_id) == sorted(set(placings(odd_dir).album_id))
    assert albums.predicted_year.between(
        training_years.min(), training_years.max()
    ).all()
    modified_year = when(col("album_id") % 5 == 0, "1800").otherwise(
        col("ano_lancamento")
    )
    rescored_df = estimate_years(
        replace(star, albums=star.albums.withColumn("ano_lancamento", modified_year))
    )
    assert_same_rows(
        rescored_df.select("album_id", "predicted_year"),
        zip(albums.album_id, albums.predicted_year),
    )


def test_market_segments(spark, data_dir):
    counts = count_matrix(placings(data_dir), "artista_id", "chart_region")
    shares = counts.div(counts.sum(axis=1), axis=0)
    artists = (
        cluster_artist_markets(spark, data_dir).toPandas().sort_values("artista_id")
    )
    assert list(zip(artists.artista_id, artists.placings)) == list(
        counts.sum(axis=1).items()
    )
    assert set(artists.segment) <= set(range(8))
    centroids = shares.groupby(artists.segment.to_numpy()).transform("mean")
    assert artists.distance.to_numpy() == pytest.approx(
        np.linalg.norm(shares - centroids, axis=1), abs=1e-9
    )
    assert (artists.distance**2).sum() <= 0.75 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_recommendations_beat_random_baseline(spark, sample_dir):
    training = defaultdict(set)
    held_out = defaultdict(set)
    for row in (
        placings(sample_dir).dropna(subset=["artista_id", "chart_id"]).itertuples()
    ):
        (held_out if row.album_id % 5 == 0 else training)[row.artista_id].add(
            row.chart_id
        )
    training_charts = set().union(*training.values())
    candidates = {
        artist: training_charts - charts for artist, charts in training.items()
    }
    recommendations = collect_rows(recommend_charts(spark, sample_dir))
    assert all(chart in candidates[artist] for artist, _, chart, _ in recommendations)
    expected_counts = {
        artist: min(5, len(charts)) for artist, charts in candidates.items()
    }
    assert Counter(artist for artist, *_ in recommendations) == expected_counts
    assert sorted(recommendations) == sorted(
        recommendations, key=lambda row: (row[0], -row[3], row[1])
    )
    baseline_hits = sum(
        5 * len(held_out[artist] & charts) / len(charts)
        for artist, charts in candidates.items()
    )
    assert (
        sum(chart in held_out[artist] for artist, _, chart, _ in recommendations)
        >= 2 * baseline_hits
    )


def test_recommendations_are_ranked_by_mean_training_affinity(spark, data_dir):
    interactions = placings(data_dir).dropna(subset=["artista_id", "chart_id"])
    training = count_matrix(
        interactions[interactions.album_id.to_numpy() % 5 != 0],
        "artista_id",
        "chart_id",
    ).clip(upper=1)
    affinities = (training.T @ training).div(training.sum(), axis=0)
    scores = (
        (training @ affinities).div(training.sum(axis=1), axis=0).where(training == 0)
    )
    actual_scores = defaultdict(list)
    for artist, _, chart, score in sorted(
        collect_rows(recommend_charts(spark, data_dir))
    ):
        assert score == pytest.approx(scores.at[artist, chart], abs=1e-8)
        actual_scores[artist].append(score)
    for artist, candidate_scores in scores.iterrows():
        assert actual_scores[artist] == pytest.approx(
            [*candidate_scores.dropna().nlargest(5)], abs=1e-8
        )
