"""Test spelling clusters against a brute-force reference and album resolution on synthetic data."""

import random
import unicodedata
from collections import Counter
from itertools import combinations
from os.path import commonprefix

from chartlake.matching.editions import base_title, resolve_album_editions
from chartlake.matching.spellings import (
    artist_spelling_clusters,
    find_single_edit_edges,
)
from chartlake.runtime import create_small_table
from chartlake.settings import Settings
from tests.support.compare import assert_same_rows, load, collect_rows
from tests.support.made_up import RUNS, write_tables


def normalize_name(name: str) -> str:
    chars = [
        char
        for char in unicodedata.normalize("NFD", name)
        if unicodedata.category(char) != "Mn"
    ]
    return " ".join("".join(chars).lower().split())


def is_fuzzy_match(a: str, b: str) -> bool:
    prefix_len = len(commonprefix([a, b]))
    x, y = a[prefix_len:], b[prefix_len:]
    return a == b or (
        min(len(a), len(b)) >= 8 and (x[1:] == y[1:] or x[1:] == y or x == y[1:])
    )


def test_spelling_clusters(spark, data_dir):
    counts = Counter(
        row.artista for row in load(data_dir, "bronze_rows") if row.artista is not None
    )
    normalized = {name: normalize_name(name) for name in counts}
    clusters = {name: {name} for name in counts}
    for a, b in combinations(counts, 2):
        if is_fuzzy_match(normalized[a], normalized[b]):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (name, min(names, key=lambda other: (-counts[other], other)), len(names))
        for name, names in clusters.items()
    ]
    assert_same_rows(artist_spelling_clusters(spark, data_dir), expected)


def test_matches_one_edit_at_any_position_but_not_two_edits(spark):
    rng, forms = random.Random(8), set()
    for length in (8, 9):
        for position in range(length + 1):
            for num_deleted, inserted in ((0, "🎻"), (1, "🎻"), (0, "xy"), (2, "xy")):
                word = "".join(rng.choices("abcdefghé", k=length))
                forms |= {
                    word,
                    word[:position] + inserted + word[position + num_deleted :],
                }
    forms = sorted(forms)
    edges_df = find_single_edit_edges(
        create_small_table(spark, enumerate(forms), "form_id bigint, form string")
    )
    expected = {
        (b, a)
        for a, b in combinations(range(len(forms)), 2)
        if is_fuzzy_match(forms[a], forms[b])
    }
    assert (
        len(expected) >= 38
        and set(collect_rows(edges_df.filter("form_id <> lowest"))) == expected
    )


def run_album_resolution(spark, directory, store, albums, served=()) -> dict:
    bronze = [
        (row_id, RUNS[0], 1950, "1", *[*album, ""][:4])
        for row_id, album in enumerate(albums)
    ]
    data_dir = write_tables(directory, {"bronze_rows": bronze, "served_albums": served})
    resolved = resolve_album_editions(
        spark, data_dir, Settings(store.folder.uri)
    ).collect()
    return {(row.artista, row.album, row.ano): row for row in resolved}


def test_editions_share_stable_work_id_across_runs(spark, store, tmp_path):
    editions = [
        ("Béla Vorun", "Aurora", "1961"),
        ("Béla Vorun", "Aurora (Deluxe Edition) [Mono]", "1999"),
        ("BELA  VORUN", "aurora ", "196?"),
        ("Bela Vorum feat. Cy", "Aurora [Mono]", "c. １９６０"),
    ]
    titles = ("Aurora II", "Aurora (Live)", "Aurora Vol. 2", "(Deluxe)", "[Mono]")
    others = [("Béla Vorun", title, "1961") for title in titles]
    others += [
        ("Cy", "Aurora", "1961"),
        (None, "Aurora", "1961"),
        (None, "Aurora", "1962"),
    ]
    others += [("Cy", None, None), ("Cy", "", None)]
    first = run_album_resolution(
        spark,
        tmp_path / "first",
        store,
        editions + others,
        served=[(8, "Aurora", 1, "Cy", "1961")],
    )
    assert {
        (first[album].work_id, first[album].standard_title, first[album].first_year)
        for album in editions
    } == {(2, "Aurora", 1960)}
    assert sorted(first[album].work_id for album in others) == [1, *range(3, 12)]

    new_albums = [
        ("Ana", "Dawn", "1950"),
        ("Bela Vorun", "Aurora (Remastered)", "2020"),
    ]
    second = run_album_resolution(
        spark, tmp_path / "second", store, new_albums + others[::-1]
    )
    assert all(second[album].work_id == row.work_id for album, row in first.items())
    assert [second[album].work_id for album in new_albums] == [12, 2]


def test_merges_injected_variants_but_not_yearly_compilations(spark, store, tmp_path):
    rng, labels = random.Random(5), {}

    def random_name() -> str:
        return " ".join(
            "".join(rng.choices("bdeiklmnorstuv", k=6)).title() for _ in range(2)
        )

    def random_entries() -> str:
        return ", ".join(
            f"Chart {rng.randrange(30)} {rng.randint(1, 20)}"
            for _ in range(rng.randint(1, 6))
        )

    for album in range(300):
        artist, title, year, entries = (
            random_name(),
            random_name(),
            rng.randint(1950, 2000),
            random_entries(),
        )
        variants = [
            (
                artist,
                f"{title} (Deluxe Edition)",
                str(year + rng.randint(0, 20)),
                random_entries(),
            ),
            (artist.upper()[:-1], title.lower(), str(year), entries),
            (f"{artist} feat. {random_name()}", title, f"{year // 10}?", entries),
            (artist, title, str(year + 1), entries),
        ]
        labels |= dict.fromkeys(
            [(artist, title, str(year), entries), *rng.sample(variants, 2)], album
        )
        if album % 5 == 0:
            labels[artist, title, str(year + rng.randint(2, 9)), random_entries()] = (
                f"namesake of {album}"
            )
    labels |= {
        ("Assorted", "Sampler", str(year), random_entries()): f"sampler {year}"
        for year in [*range(1952, 2024), "197?"]
    }

    resolved = run_album_resolution(spark, tmp_path, store, list(labels))
    confusion = Counter(
        (labels[a] == labels[b], resolved[a[:3]].work_id == resolved[b[:3]].work_id)
        for a, b in combinations(labels, 2)
    )
    tp = confusion[True, True]
    precision = tp / (tp + confusion[False, True])
    recall = tp / (tp + confusion[True, False])
    assert precision >= 0.95 and recall >= 0.88, (precision, recall)
    assert {
        row.variants for (artist, *_), row in resolved.items() if artist == "Assorted"
    } == {1}


def test_base_title_strips_punctuation_unless_title_is_only_punctuation(spark):
    titles = {
        "Aurora!": "aurora",
        "Hits, Vol. 2 [Mono]": "hits vol 2",
        "?": "?",
        "...": "...",
        "": "",
        None: None,
    }
    df = create_small_table(spark, [(title,) for title in titles], "title string")
    assert_same_rows(df.select("title", base_title("title")), titles.items())


def test_every_variant_is_resolved_once(spark, odd_dir):
    variants = {
        (row.artista, row.album, row.ano) for row in load(odd_dir, "bronze_rows")
    }
    variants |= {
        (row.artista, row.nome_album, row.ano_lancamento)
        for row in load(odd_dir, "served_albums")
    }
    resolved_df = resolve_album_editions(spark, odd_dir).dropna(subset="work_id")
    assert_same_rows(resolved_df.select("artista", "album", "ano"), variants)
