"""Crawl a list of URLs, store the fetched pages and record the outcome of every request."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, coalesce, col, lit, max_by, when

from chartlake.functions.naming import run_label
from chartlake.functions.times import timestamp_ntz_literal, utc_now
from chartlake.lake import open_store
from chartlake.operators.dedup import keep_last
from chartlake.operators.dimensions import get_max_key
from chartlake.operators.ordering import number_rows
from chartlake.operators.reshape import union_batches
from chartlake.runtime import run_concurrently, create_small_table
from chartlake.settings import Settings
from chartlake.sources.site import (
    CATALOG_PAGE,
    PAGE_KEY,
    RECORDED_SITE_URL,
    build_year_manifest,
)
from chartlake.sources.snapshots import InputNotFoundError, SnapshotStore
from chartlake.sources.tables import (
    SCHEMAS,
    column_names,
    get_latest_run_time,
    filter_by_run,
    read_table,
)
from chartlake.sources.web import (
    HttpTransport,
    ReplayTransport,
    Transport,
    fetch_outcome,
)

log = logging.getLogger(__name__)


def crawl(
    store: SnapshotStore, requests: DataFrame, transport: Transport, run_ts: datetime
) -> DataFrame:
    """Send each request once and store the responses. Return the stored table so later actions don't refetch.

    The crawl summary counts requests by outcome and marks the crawl as failed if any outcome is fatal.
    """
    crawl_store = get_crawl_store(store, run_ts)
    responses = crawl_store.write(
        transport(requests).withColumn("outcome", fetch_outcome()), "answers.parquet"
    )
    outcome_counts = dict(responses.groupBy("outcome").count().collect())
    summary = {
        "failed": "fatal" in outcome_counts,
        "replayed": isinstance(transport, ReplayTransport),
        "outcomes": outcome_counts,
    }
    crawl_store.folder.write_json("summary.json", summary)
    if "fatal" in outcome_counts:
        log.error("The crawl of %s failed: %s", run_ts, outcome_counts)
    elif set(outcome_counts) - {"ok"}:
        log.warning("The crawl of %s skipped pages: %s", run_ts, outcome_counts)
    return responses


def build_site_requests(
    album_pages: DataFrame, catalog_pages: DataFrame, site_url: str
) -> DataFrame:
    """Build the daily crawl's requests: each year's first page, the site's other known pages and the catalogue.

    The catalogue request uses the URL last fetched on this site, falling back to the default URL.
    """
    spark = album_pages.sparkSession
    is_on_site = col("url").startswith(site_url)
    first_pages = build_year_manifest(spark, site_url).withColumn(
        "page_no", lit(1).cast("bigint")
    )
    previous_fetches = album_pages.filter(is_on_site).select(
        "url", "fetch_id", *PAGE_KEY
    )
    known_pages = keep_last(previous_fetches, ["url"], ["fetch_id"]).drop("fetch_id")
    catalog_url = coalesce(max_by("url", "fetch_id"), lit(site_url + CATALOG_PAGE))
    requests_by_table = {
        "album_pages": known_pages.unionByName(
            first_pages.join(known_pages, "url", "anti")
        ),
        "catalog_pages": catalog_pages.filter(is_on_site).agg(catalog_url.alias("url")),
    }
    return union_batches(requests_by_table, "page_table")


def crawl_year_pages(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Replay the latest recorded crawl for the year manifest and every other known URL."""
    recorded_pages = read_table(spark, data_dir, "album_pages")
    run_ts = get_latest_run_time(recorded_pages) or utc_now()
    urls = build_year_manifest(spark).unionByName(
        recorded_pages.select("url"), allowMissingColumns=True
    )
    requests = urls.groupBy("url").agg(F.max("page_year").alias("manifest_year"))
    responses = crawl(
        open_store(spark, settings),
        requests,
        ReplayTransport(filter_by_run(recorded_pages, run_ts)),
        run_ts,
    )
    return _summarize_responses(responses, "manifest_year")


def crawl_live_site(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch the day's ranking and catalogue pages and write them to a directory that the daily run can read.

    With `site_url` set, executors fetch over HTTPS with certificate verification and timeouts. `data_dir` holds
    earlier crawls, such as yesterday's output, which provide the site's other known pages and the last `fetch_id`.

    Without a site URL or a transport, a trial run replays the latest recorded responses with their original run
    timestamp and is flagged as a replay in its summary. Replaying into a persistent root raises `ValueError`, so
    that stale pages cannot be mistaken for a new crawl.
    """
    settings = settings or Settings.from_session(spark)
    is_replay = not (settings.site_url or transport)
    if is_replay and settings.root:
        raise ValueError(
            "A crawl into a lasting root needs --site-url or spark.chartlake.site.url."
        )
    store, run_ts = open_store(spark, settings), settings.run_time or utc_now()
    history = {
        name: read_recorded_pages(spark, data_dir, name)
        for name in ("album_pages", "catalog_pages")
    }
    requests = build_site_requests(
        history["album_pages"],
        history["catalog_pages"],
        settings.site_url or RECORDED_SITE_URL,
    )
    max_fetch_id = get_max_key(union_batches(history, "page_table"), "fetch_id")
    numbered_requests = number_rows(
        requests, ["page_table", "url"], "fetch_id", after=max_fetch_id
    )
    if is_replay:
        transport, run_ts = (
            _build_replay_transport(history),
            get_latest_run_time(history["album_pages"]) or run_ts,
        )
    transport = transport or HttpTransport(settings.site_connections)
    responses = crawl(
        store,
        numbered_requests.withColumn("run_ts", timestamp_ntz_literal(run_ts)),
        transport,
        run_ts,
    )

    def write_page_table(name: str) -> None:
        pages = responses.filter(
            (col("page_table") == name) & (col("outcome") != "unanswered")
        )
        get_crawl_store(store, run_ts).write(
            pages.select(column_names(name)), f"{name}.parquet"
        )

    run_concurrently(
        spark,
        lambda: write_page_table("album_pages"),
        lambda: write_page_table("catalog_pages"),
    )
    return _summarize_responses(responses, "page_table", "fetch_id")


def read_recorded_pages(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a page table from earlier crawls, or return an empty DataFrame if it does not exist."""
    try:
        return read_table(spark, data_dir, table_name)
    except InputNotFoundError:
        log.warning(
            "There is no %s table in %s, so this counts as the first crawl.",
            table_name,
            data_dir,
        )
        return create_small_table(spark, [], SCHEMAS[table_name])


def _build_replay_transport(history: Mapping[str, DataFrame]) -> Transport:
    latest_pages = {
        name: filter_by_run(pages, get_latest_run_time(pages))
        for name, pages in history.items()
    }
    return ReplayTransport(union_batches(latest_pages, "page_table"))


def get_crawl_store(store: SnapshotStore, run_ts: datetime) -> SnapshotStore:
    """Return the store for a crawl's page tables. Its directory is valid input for any job that reads them."""
    return store.under(f"crawls/{run_label(run_ts)}")


def _summarize_responses(responses: DataFrame, *extra_columns: str) -> DataFrame:
    html_chars = when(col("outcome") == "ok", char_length("html"))
    return responses.select(
        "url", *extra_columns, "outcome", "status", html_chars.alias("html_chars")
    )
