"""Run six manually verified album rows through every layer and check the jobs' persisted output."""

import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chartlake.plans import daily, gold, silver
from chartlake.plans.catalog import Catalog, chart_catalog_job
from chartlake.plans.exports import typed_album_rows
from chartlake.plans.steps import entry_columns
from chartlake.settings import Settings
from chartlake.sources.layers import read_silver
from chartlake.sources.tables import read_table
from chartlake.star import Star
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.made_up import RUNS, make_album_page, make_catalog_page, write_tables

RUN_TS = datetime(2024, 1, 2)
BRONZE_KEY = "bronze_albums_20240102_000000.parquet"
BRONZE_ROWS = [
    (10, RUN_TS, 1950, "1", "Ana", "Aurora", "1951", "US 1, UK 2"),
    (20, RUN_TS, 1950, "2", "Béla", "Hits", "1952", "UK 2, US 1, US 1"),
    (30, RUN_TS, 1951, "7", "Ana", "Aurora", "1951", "US 1, DE 3"),
    (40, RUN_TS, 1951, "8", "Cy", "Quiet", "1951", ""),
    (50, RUN_TS, 1953, "1", "Béla", "Hits", "1953", "FR 4 (May, 1953),"),
    (60, RUN_TS, 1953, "=2", "Dee", "Lost", "1953", None),
]


@pytest.fixture(scope="module")
def six_rows(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("six"), {"bronze_rows": BRONZE_ROWS[::-1]}
    )


def stored(store, key):
    return store.spark.read.parquet(store.folder.path(key))


def test_bronze_rows_produce_expected_star_schema(
    spark, six_rows, store, like_a_cluster
):
    keys = silver.write_silver(
        store, read_table(spark, six_rows, "bronze_rows"), [BRONZE_KEY]
    )
    assert keys == [f"silver_{BRONZE_KEY}"]
    assert stored(store, keys[0]).columns[:5] == [
        "Posicao",
        "Artista",
        "Album",
        "Ano",
        "Entrada_Parada",
    ]
    silver_df = read_silver(store, keys)
    assert collect_rows(silver_df.orderBy("row_id").select(*silver.TEXTS)) == [
        ("1", "Ana", "Aurora", "1951", "US 1"),
        ("1", "Ana", "Aurora", "1951", " UK 2"),
        ("2", "Béla", "Hits", "1952", "UK 2"),
        ("2", "Béla", "Hits", "1952", " US 1"),
        ("7", "Ana", "Aurora", "1951", " DE 3"),
        ("8", "Cy", "Quiet", "1951", ""),
        ("1", "Béla", "Hits", "1953", "FR 4 (May"),
        ("1", "Béla", "Hits", "1953", " 1953)"),
        ("1", "Béla", "Hits", "1953", ""),
    ]

    gold.write_gold(
        store,
        silver_df,
        Catalog.newest(read_table(spark, six_rows, "catalog_pages")),
        RUN_TS,
    )
    star = Star.newest(store)
    assert_same_rows(star.artists, [(1, "Ana"), (2, "Béla"), (3, "Cy")])
    assert sorted(collect_rows(star.albums)) == [
        (1, "Aurora", 1, "Ana", "1951"),
        (2, "Hits", 2, "Béla", "1952"),
        (3, "Quiet", 3, "Cy", "1951"),
        (4, "Hits", 2, "Béla", "1953"),
    ]
    assert_same_rows(
        star.entries,
        enumerate(
            ["US 1", " UK 2", "UK 2", " US 1", " DE 3", "", "FR 4 (May", " 1953)"], 1
        ),
    )
    album_ids = [1, 1, 2, 4, 2, 4, 1, 3, 2, 4, 2, 4, 2, 4]
    entry_ids = [1, 2, 3, 3, 4, 4, 5, 6, 7, 7, 8, 8, 6, 6]
    assert_same_rows(
        star.facts, zip(range(1, 15), album_ids, entry_ids, "11222278111111")
    )
    catalog_df = stored(store, "gold_charts_data_20240102000000.parquet")
    assert catalog_df.isEmpty() and len(catalog_df.columns) == 8


def test_trim_tokens_and_match_year_options(spark, six_rows, store):
    keys = silver.write_silver(
        store,
        read_table(spark, six_rows, "bronze_rows"),
        [BRONZE_KEY],
        trim_tokens=True,
    )
    silver_df = read_silver(store, keys)
    assert gold.entry_dimension(silver_df).count() == 6
    assert (
        gold.build_fact_table(silver_df, match_year=True).count()
        == silver_df.count()
        == 9
    )


def test_daily_run_applies_trim_tokens_and_match_year_settings(spark, tmp_path):
    html = make_album_page([row[3:] for row in BRONZE_ROWS[:5]])
    data_dir = write_tables(
        tmp_path,
        {"album_pages": [(1, RUN_TS, 1950, 1, "url", RUN_TS, 200, None, html)]},
    )
    facts_df = daily.daily_run_end_to_end(
        spark, data_dir, Settings(trim_tokens=True, match_year=True)
    )
    assert collect_rows(facts_df.agg(F.max("fact_id"), F.max("parada_id"))) == [(9, 6)]


def test_wide_format_pads_short_and_null_lists(spark, six_rows):
    wide_df = entry_columns(spark, six_rows)
    assert wide_df.columns == ["row_id", "0", "1", "2"]
    assert sorted(collect_rows(wide_df))[3:] == [
        (40, "", None, None),
        (50, "FR 4 (May", " 1953)", ""),
        (60, None, None, None),
    ]


def test_cast_failures_are_quarantined_with_raw_values(spark, six_rows, store):
    typed_album_rows(spark, six_rows, Settings(store.folder.uri))
    assert stored(store, "exports/typed_albums.parquet").count() == 5
    assert collect_rows(
        stored(store, "quarantine/typed_albums.parquet").select("posicao", "problem")
    ) == [("=2", "rank")]


def test_reprocessing_one_backfilled_run_leaves_others_unchanged(spark, odd_dir, store):
    settings = Settings(store.folder.uri)
    initial_rows = collect_rows(silver.silver_backfill(spark, odd_dir, settings))
    assert_same_rows(silver.silver_backfill(spark, odd_dir, settings), initial_rows)
    snapshots_before = store.finished()
    silver.silver_normalize_job(spark, odd_dir, settings)
    assert [
        key
        for key, written_at in store.finished().items()
        if written_at != snapshots_before[key]
    ] == [max(snapshots_before)]


@pytest.mark.parametrize(
    ("status", "html", "message"),
    [
        (503, make_catalog_page(["abcdefg"]), "was skipped"),
        (200, "<p>No table</p>", "has no chart table"),
        (200, make_catalog_page(["abcdef"]), "1 of 1 rows lack a cell"),
    ],
    ids=["failed", "no table", "incomplete"],
)
def test_invalid_catalog_is_logged_and_published_empty(
    spark, tmp_path, store, caplog, status, html, message
):
    pages = [
        (1, RUN_TS, "url", RUN_TS, 200, None, make_catalog_page(["abcdefg"])),
        (2, RUN_TS, "url", RUN_TS, status, None, html),
    ]
    with caplog.at_level(logging.WARNING):
        chart_catalog_job(
            spark,
            write_tables(tmp_path, {"catalog_pages": pages}),
            Settings(store.folder.uri),
        )
    assert message in caplog.text
    assert stored(store, "gold_charts_data_20240102000000.parquet").isEmpty()


def test_connection_error_falls_back_to_previous_catalog(
    spark, tmp_path, store, caplog
):
    responses = [
        (RUN_TS, None, "abcdefg"),
        (RUNS[2], None, "hijklmn"),
        (RUNS[2], "timeout", "opqrstu"),
    ]
    pages = [
        (n, run_ts, "url", run_ts, 200, error, make_catalog_page([row]))
        for n, (run_ts, error, row) in enumerate(responses)
    ]
    charts_df = chart_catalog_job(
        spark,
        write_tables(tmp_path, {"catalog_pages": pages}),
        Settings(store.folder.uri),
    )
    assert collect_rows(charts_df) == [(1, *"abcdefg")]
    assert list(store.finished()) == ["gold_charts_data_20240102000000.parquet"]
    assert f"{RUNS[2]} failed (timeout)" in caplog.text
