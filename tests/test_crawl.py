"""Crawler tests using a fake HTTP client. No test opens a connection; the site and its pages are synthetic."""

import socket
import ssl
import urllib.error
import urllib.request
import urllib.response
from collections import Counter
from datetime import datetime
from email import message_from_string
from io import BytesIO

import pytest
from chartlake.plans.catalog import chart_catalog_job
from chartlake.plans.crawl import crawl, crawl_live_site, crawl_year_pages
from chartlake.plans.crawl_repair import crawl_repair_job
from chartlake.plans.site_run import site_to_served_star
from chartlake.runtime import create_small_table
from chartlake.settings import Settings
from chartlake.sources.web import HttpTransport, verifying_opener
from chartlake.specs import get_sql_spec
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, load, collect_rows, run_sql

SITE_URL = "https://site.example/"
NOON = datetime(2024, 5, 1, 12)


def fake_transport(responses: dict[str, list], request_log) -> HttpTransport:
    """Build a transport that serves each page's bodies, statuses or errors in order and logs requests to a file."""

    class FakeOpener:
        def open(self, url, timeout):
            with open(request_log, "a") as log:
                log.write(f"{url.removeprefix(SITE_URL)}\n")
            response_queue = responses.get(url.removeprefix(SITE_URL), [404])
            response = (
                response_queue.pop(0) if len(response_queue) > 1 else response_queue[0]
            )
            if isinstance(response, int):
                raise urllib.error.HTTPError(url, response, "", None, None)
            if isinstance(response, OSError):
                raise urllib.error.URLError(response)
            return urllib.response.addinfourl(
                BytesIO(response), message_from_string(""), url, 200
            )

    return HttpTransport(connections=3, backoff_seconds=0, make_opener=FakeOpener)


def test_crawl_classifies_outcomes_and_retries_without_duplicate_requests(
    spark, store, tmp_path
):
    responses = {
        "utf8": ["é".encode()],
        "latin": ["é".encode("latin-1")],
        "busy": [503, TimeoutError(), b"at last"],
        "gone": [404],
        "forged": [ssl.SSLError()],
        "slow": [TimeoutError()],
        "closed": [ConnectionRefusedError()],
        "unknown": [socket.gaierror()],
    }
    page_urls = [(page, SITE_URL + page) for page in responses] + [
        ("local", "file:///x")
    ]
    requests_df = create_small_table(spark, page_urls, "page string, url string")
    pages_df = crawl(
        store, requests_df, fake_transport(responses, tmp_path / "log"), NOON
    )
    assert_same_rows(
        pages_df.select("page", "outcome", "status", "error", "html"),
        [
            ("utf8", "ok", 200, None, "é"),
            ("latin", "ok", 200, None, "é"),
            ("busy", "ok", 200, None, "at last"),
            ("gone", "skipped", 404, None, None),
            ("forged", "skipped", None, "ssl", None),
            ("slow", "fatal", None, "timeout", None),
            ("closed", "fatal", None, "refused", None),
            ("unknown", "fatal", None, "dns", None),
            ("local", "fatal", None, "scheme", None),
        ],
    )
    attempts = Counter((tmp_path / "log").read_text().split())
    assert attempts == {
        page: 3 if page in ("busy", "slow", "closed", "unknown") else 1
        for page in responses
    }
    assert store.folder.read_json("crawls/20240501_120000/summary.json")["failed"]


def test_certificates_are_verified():
    [handler] = [
        handler
        for handler in verifying_opener().handlers
        if isinstance(handler, urllib.request.HTTPSHandler)
    ]
    assert (
        handler._context.verify_mode == ssl.CERT_REQUIRED
        and handler._context.check_hostname
    )


def test_crawl_without_site_url_replays_and_continues_fetch_id_sequence(spark, odd_dir):
    outcomes_df = crawl_live_site(spark, odd_dir)
    expected = run_sql(get_sql_spec(crawl_year_pages), odd_dir).drop_columns(
        "manifest_year"
    )
    assert_same_rows(
        outcomes_df.filter("page_table = 'album_pages'").select(expected.column_names),
        collect_rows(expected),
    )
    catalog_df = outcomes_df.filter("page_table = 'catalog_pages'").select(
        "url", "outcome"
    )
    assert collect_rows(catalog_df) == [(load(odd_dir, "catalog_pages")[0].url, "ok")]
    max_fetch_id = max(page.fetch_id for page in load(odd_dir, "album_pages"))
    assert sorted(outcomes_df.toArrow()["fetch_id"].to_pylist()) == list(
        range(max_fetch_id + 1, max_fetch_id + expected.num_rows + 2)
    )


def test_replay_keeps_recorded_run_time_and_rejects_persistent_root(
    spark, odd_dir, store, monkeypatch
):
    with pytest.raises(ValueError, match="--site-url"):
        crawl_live_site(spark, odd_dir, Settings(store.folder.uri))
    monkeypatch.setattr("chartlake.plans.crawl.open_store", lambda *_: store)
    crawl_live_site(spark, odd_dir, Settings(run_time=NOON))
    assert store.folder.read_json("crawls/20240312_020009/summary.json")["replayed"]


def test_repair_refetches_only_invalid_pages(spark, data_dir):
    expected = []
    for run_ts, crawl_pages in brute.repair_crawls(
        load(data_dir, "album_pages")
    ).items():
        for key, (first_fetch, selected_fetch) in crawl_pages.items():
            state_before = brute.page_state(first_fetch)
            state_after = brute.page_state(selected_fetch)
            row_count = (
                len(brute.album_rows(selected_fetch.html))
                if state_after in ("sound", "incomplete")
                else 0
            )
            expected.append(
                (
                    run_ts,
                    *key,
                    state_before,
                    1 + (state_before != "sound"),
                    state_after,
                    selected_fetch and selected_fetch.fetch_id,
                    row_count,
                )
            )
    assert_same_rows(crawl_repair_job(spark, data_dir), expected)


def test_replay_serves_star_schema_from_latest_successful_run(spark, odd_dir):
    crawls = brute.repair_crawls(load(odd_dir, "album_pages"))
    pages_by_run = {
        run_ts: [page for _, page in pages.values() if page]
        for run_ts, pages in crawls.items()
    }
    run_ts = max(run_ts for run_ts in pages_by_run if brute.lands(pages_by_run[run_ts]))

    def nullify_if_any_overlong(*values: str) -> list:
        return [value if max(map(len, values)) <= 255 else None for value in values]

    star = brute.build_flat_star(
        brute.silver([row[3:] for row in brute.scraped(pages_by_run[run_ts])])
    )
    expected = [
        (
            run_ts,
            *fact[:2],
            fact[3],
            fact[8],
            *nullify_if_any_overlong(*fact[4:7]),
            *nullify_if_any_overlong(fact[7]),
        )
        for fact in star
    ]
    assert_same_rows(site_to_served_star(spark, odd_dir), expected)
