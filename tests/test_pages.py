"""Test the HTML parsing jobs against brute-force references."""

from itertools import pairwise

from chartlake.audits.crawls import (
    crawl_refetch_plan,
    html_table_cells,
    landing_run_report,
)
from chartlake.audits.layers import length_violations
from chartlake.plans.catalog import (
    catalog_change_log,
    catalog_rejected_rows,
    chart_catalog_job,
)
from chartlake.plans.daily import daily_run_end_to_end
from chartlake.plans.history import bronze_from_last_good_pages, union_bronze_batches
from chartlake.plans.steps import extract_album_rows, extract_chart_rows
from chartlake.sources.site import CHART_LIST_LAYOUT
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, load
from tests.support.made_up import ALBUM_CELLS, CHART_CELLS


def test_daily_run(spark, data_dir):
    *_, latest_crawl = filter(
        brute.lands, brute.crawls(load(data_dir, "album_pages")).values()
    )
    expected = brute.build_flat_star(
        brute.silver([row[3:] for row in brute.scraped(latest_crawl)])
    )
    assert_same_rows(daily_run_end_to_end(spark, data_dir), expected)


def test_run_report(spark, data_dir):
    pages = load(data_dir, "album_pages")
    expected = []
    for run_ts, crawl in brute.crawls(pages).items():
        crawl_fetch_ids = {page.fetch_id for page in crawl}
        superseded = [
            page
            for page in pages
            if page.run_ts == run_ts and page.fetch_id not in crawl_fetch_ids
        ]
        retried = {(page.page_year, page.page_no) for page in superseded}
        ok = [page for page in crawl if page.status == 200]
        fatal = [page for page in crawl if page.error not in (None, "ssl")]
        empty = [page for page in ok if not brute.album_rows(page.html)]
        rows = brute.scraped(crawl)
        incomplete = [row for row in rows if None in row]
        expected.append(
            (
                run_ts,
                *map(len, (crawl, retried, ok, fatal, empty, rows, incomplete)),
                brute.lands(crawl),
            )
        )
    assert_same_rows(landing_run_report(spark, data_dir), expected)


def test_refetch_plan(spark, data_dir):
    *earlier_crawls, latest_crawl = brute.crawls(load(data_dir, "album_pages")).values()
    plan = {
        (page.page_year, page.page_no): (page.url, "unrequested")
        for crawl in earlier_crawls
        for page in crawl
    }
    for page in latest_crawl:
        rows = brute.album_rows(page.html)
        problems = {
            "fatal": page.error not in (None, "ssl"),
            "skipped": page.status != 200,
            "empty": not rows,
            "incomplete": any(None in row for row in rows),
        }
        plan[page.page_year, page.page_no] = (
            page.url,
            next(filter(problems.get, problems), None),
        )
    expected = [
        (*page, url, reason, reason in ("fatal", "incomplete"))
        for page, (url, reason) in plan.items()
        if reason
    ]
    assert any(row[-1] for row in expected) == (not brute.lands(latest_crawl))
    assert_same_rows(crawl_refetch_plan(spark, data_dir), expected)


def test_html_table_cells(spark, data_dir):
    expected = [
        (page.fetch_id, cell_no, *cell)
        for page in brute.get_successful_fetches(load(data_dir, "album_pages"))
        for cell_no, cell in enumerate(brute.table_cells(page.html), 1)
    ]
    assert_same_rows(html_table_cells(spark, data_dir), expected)


def test_raw_extracts(spark, data_dir):
    for job, table_name, parse_rows, cells in (
        (extract_album_rows, "album_pages", brute.album_rows, ALBUM_CELLS),
        (extract_chart_rows, "catalog_pages", brute.chart_rows, CHART_CELLS),
    ):
        expected = [
            (page.fetch_id, row_no, *row, brute.missing_cells(row, cells))
            for page in brute.get_successful_fetches(load(data_dir, table_name))
            for row_no, row in enumerate(parse_rows(page.html), 1)
        ]
        assert_same_rows(job(spark, data_dir), expected)


def test_bronze_uses_latest_valid_pages(spark, data_dir):
    latest = {}
    for page in brute.get_successful_fetches(load(data_dir, "album_pages")):
        rows = brute.album_rows(page.html)
        if rows and not any(None in row for row in rows):
            latest[page.page_year, page.page_no] = [
                (row_no, page.run_ts, *row) for row_no, row in enumerate(rows, 1)
            ]
    expected = [(*page, *row) for page, rows in latest.items() for row in rows]
    assert_same_rows(bronze_from_last_good_pages(spark, data_dir), expected)


def test_consolidated_history(spark, data_dir):
    stored = [
        (
            "stored",
            row.run_ts,
            row.page_year,
            row.posicao,
            row.artista,
            row.album,
            row.ano,
            row.entradas_nas_paradas,
        )
        for row in sorted(load(data_dir, "bronze_rows"), key=lambda row: row.row_id)
    ]
    scraped = [
        ("scraped", run_ts, row[0], *row[3:])
        for run_ts, crawl in brute.crawls(load(data_dir, "album_pages")).items()
        for row in brute.scraped(crawl)
        if None not in row
    ]
    sorted_rows = sorted(stored + scraped, key=lambda row: row[1])
    assert_same_rows(
        union_bronze_batches(spark, data_dir),
        [(i, *row) for i, row in enumerate(sorted_rows, 1)],
    )


def test_catalog(spark, data_dir):
    assert_same_rows(
        chart_catalog_job(spark, data_dir),
        brute.charts_data(load(data_dir, "catalog_pages")),
    )


def test_catalog_rejected_rows(spark, data_dir):
    expected = [
        (
            page.fetch_id,
            row_no,
            page.run_ts,
            row[0],
            brute.missing_cells(row, CHART_CELLS),
        )
        for page in brute.get_successful_fetches(load(data_dir, "catalog_pages"))
        for row_no, row in enumerate(brute.chart_rows(page.html), 1)
        if None in row
    ]
    assert_same_rows(catalog_rejected_rows(spark, data_dir), expected)


def test_catalog_changes(spark, data_dir):
    versions = []
    for page in brute.get_successful_fetches(load(data_dir, "catalog_pages")):
        complete = [
            row for row in reversed(brute.chart_rows(page.html)) if None not in row
        ]
        values = {
            (row[0], field): text
            for row in complete
            for field, text in zip(CHART_LIST_LAYOUT.fields[1:], row[1:])
        }
        if values:
            versions.append((page.fetch_id, values))
    expected = [
        (fetch_id, *key, old.get(key), new.get(key))
        for (_, old), (fetch_id, new) in pairwise(versions)
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    assert_same_rows(catalog_change_log(spark, data_dir), expected)


def test_length_violations(spark, data_dir):
    charts = brute.charts_data(load(data_dir, "catalog_pages"))
    layers = {
        "bronze": map(vars, load(data_dir, "bronze_rows")),
        "silver": map(vars, load(data_dir, "silver_rows")),
        "catalog": [
            dict(zip(["row_id", *CHART_LIST_LAYOUT.fields], chart)) for chart in charts
        ],
    }
    expected = [
        (layer, row["row_id"], column, len(value))
        for layer, rows in layers.items()
        for row in rows
        for column, value in row.items()
        if isinstance(value, str)
        and len(value) > 255
        and column != "entradas_nas_paradas"
    ]
    assert {row[0] for row in expected} == set(layers)
    assert_same_rows(length_violations(spark, data_dir), expected)
