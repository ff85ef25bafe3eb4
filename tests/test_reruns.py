"""Test layer job reruns on a persistent storage root: unchanged input, late-arriving pages and failure recovery."""

import pytest

from chartlake.functions.naming import GOLD_TABLES, gold_key
from chartlake.plans import gold
from chartlake.plans.carry_over import bronze_incremental_landing
from chartlake.plans.catalog import Catalog
from chartlake.runtime import create_small_table
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import SCHEMAS
from chartlake.star import Star
from tests.support import brute_force as brute
from tests.support.calls import count_calls
from tests.support.compare import assert_same_rows, load
from tests.support.made_up import RUNS


def test_incremental_load_matches_full_load(spark, data_dir):
    expected, bodies = [], {}
    for run_ts, crawl in brute.crawls(load(data_dir, "album_pages")).items():
        if brute.lands(crawl):
            previous, bodies = bodies, {
                (page.page_year, page.page_no): page.html
                for page in crawl
                if page.status == 200
            }
            origins = {
                page: "carried" if html == previous.get(page) else "parsed"
                for page, html in bodies.items()
            }
            expected += [
                (run_ts, *row, origins[row[:2]]) for row in brute.scraped(crawl)
            ]
    assert {row[-1] for row in expected} == {"carried", "parsed"}
    assert_same_rows(bronze_incremental_landing(spark, data_dir), expected)


def test_partially_rebuilt_star_schema_is_not_visible_to_readers(
    spark, store, monkeypatch
):
    catalog = Catalog.newest(create_small_table(spark, [], SCHEMAS["catalog_pages"]))
    original_write = SnapshotStore.write

    def build_gold(name: str, run_ts) -> None:
        gold.write_gold(
            store,
            create_small_table(
                spark, [(1, run_ts, *[name] * 5)], SCHEMAS["silver_rows"]
            ),
            catalog,
            run_ts,
        )

    def read_visible_values() -> set[str]:
        return set(
            Star.newest(store).album_entries().select(*gold.FLAT_COLUMNS[4:]).first()
        )

    def make_failing_write(failing_table: str):
        def failing_write(self, df, key):
            if key == gold_key(failing_table, RUNS[3]):
                raise OSError("made-up failure")
            return original_write(self, df, key)

        return failing_write

    build_gold("Earlier", RUNS[2])
    build_gold("Ana", RUNS[3])
    count_calls(monkeypatch, gold, "link_facts", failures=1)
    with pytest.raises(OSError):
        build_gold("Bob", RUNS[3])
    assert read_visible_values() == {"Ana"}
    for table in GOLD_TABLES:
        monkeypatch.setattr(SnapshotStore, "write", make_failing_write(table))
        with pytest.raises(OSError):
            build_gold(table, RUNS[3])
        assert read_visible_values() == {"Earlier"}
    monkeypatch.setattr(SnapshotStore, "write", original_write)
    build_gold("Bob", RUNS[3])
    assert read_visible_values() == {"Bob"}
