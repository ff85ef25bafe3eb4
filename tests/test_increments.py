"""Tests that incremental merges and repairs are idempotent and resumable."""

from dataclasses import replace

import pytest

from chartlake.audits.keys import find_foreign_key_violations
from chartlake.plans import increments
from chartlake.plans.increments import (
    merge_artists,
    merge_new_runs,
    merge_star,
    upsert_silver_current,
)
from chartlake.plans.star_repair import repair_served_star
from chartlake.settings import Settings
from chartlake.sources.tables import filter_by_runs, read_latest_run, read_table
from chartlake.specs import get_sql_spec
from chartlake.star import Star
from tests.support.calls import count_calls
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    load,
    collect_rows,
)
from tests.support.made_up import RUNS


def test_repeated_artist_merge_preserves_surrogate_keys(spark, odd_dir):
    silver_df = read_latest_run(spark, odd_dir, "silver_rows")
    merged_df = merge_artists(
        read_table(spark, odd_dir, "served_artists"), silver_df
    ).drop("state")
    assert_same_rows(
        merge_artists(merged_df, silver_df).drop("state"), collect_rows(merged_df)
    )


def test_star_merge_preserves_existing_rows_and_is_idempotent(spark, odd_dir, store):
    silver_df = read_latest_run(spark, odd_dir, "silver_rows")
    existing = Star.served(spark, odd_dir)
    output_store = store.under_new("merged")
    assert not merge_star(output_store, existing, silver_df).isEmpty()
    table_names = ("artists", "albums", "entries", "facts")
    merged = replace(
        existing,
        **{
            name: read_table(spark, output_store.folder.uri, f"served_{name}")
            for name in table_names
        },
    )
    for name in table_names:
        assert set(collect_rows(getattr(existing, name))) < set(
            collect_rows(getattr(merged, name))
        )
    new_albums_df = merged.albums.join(existing.albums, "album_id", "anti")
    min_key_by_artist = dict(
        sorted(
            ((name, key) for key, name in collect_rows(merged.artists)),
            key=lambda artist: -artist[1],
        )
    )
    assert all(
        min_key_by_artist[name] == key
        for name, key in collect_rows(new_albums_df.select("artista", "artista_id"))
    )
    assert set(collect_rows(find_foreign_key_violations(merged))) <= set(
        collect_rows(find_foreign_key_violations(existing))
    )
    assert merge_star(store.under_new("merged"), merged, silver_df).isEmpty()


def test_merge_processes_each_run_once_including_late_arrivals(
    spark, odd_dir, store, monkeypatch
):
    silver_df = read_table(spark, odd_dir, "silver_rows")
    calls = count_calls(monkeypatch, increments, "merge_run")
    for runs in (RUNS[1::2], RUNS[2:], RUNS):
        merge_new_runs(store, filter_by_runs(silver_df, runs))
    assert_matches_sql(
        merge_new_runs(store, silver_df), get_sql_spec(upsert_silver_current), odd_dir
    )
    assert calls["merge_run"] == len(RUNS) and len(store.finished()) == 2


def test_late_arriving_rows_for_merged_run_are_not_lost(spark, odd_dir, store):
    silver_df = read_table(spark, odd_dir, "silver_rows")
    merge_new_runs(store, filter_by_runs(silver_df, RUNS[2:]).filter("row_id > 0"))
    with pytest.raises(ValueError, match="gained rows"):
        merge_new_runs(store, filter_by_runs(silver_df, RUNS[3:]))
    assert_matches_sql(
        merge_new_runs(store, silver_df), get_sql_spec(upsert_silver_current), odd_dir
    )


def test_star_repair_accounts_for_every_row_and_is_idempotent(spark, odd_dir, store):
    settings, first_dir, second_dir = Settings(store.folder.uri), *(
        f"{store.folder.uri}/repaired_star/{n:08}" for n in (1, 2)
    )
    facts = collect_rows(repair_served_star(spark, odd_dir, settings))
    quarantined = load(first_dir, "quarantined_facts")
    assert len(facts) + len(quarantined) == len(load(odd_dir, "served_facts"))
    assert {"album_id is null", "parada_id leads nowhere"} <= {
        fact.reason for fact in quarantined
    }
    ids_before, ids_after = (
        {row.parada_id for row in load(directory, "served_entries")}
        for directory in (odd_dir, first_dir)
    )
    retired_id_map = {
        row.retired_id: row.kept_id
        for row in load(first_dir, "retired_ids")
        if row.table_name == "served_entries"
    }
    assert (
        set(retired_id_map) == ids_before - ids_after
        and set(retired_id_map.values()) < ids_after
    )

    assert_same_rows(repair_served_star(spark, first_dir, settings), facts)
    assert (
        load(second_dir, "quarantined_facts") == load(second_dir, "retired_ids") == []
    )
