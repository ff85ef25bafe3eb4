"""Crawl a day's pages, with a single retry for each page that did not return a valid response."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, isnotnull, lit, nvl, when, xxhash64

from chartlake.functions.naming import run_label
from chartlake.functions.times import timestamp_ntz_literal
from chartlake.lake import open_store
from chartlake.operators.dedup import keep_first, keep_last
from chartlake.operators.reshape import union_batches
from chartlake.plans.crawl import get_crawl_store
from chartlake.runtime import scratch_space
from chartlake.settings import Settings
from chartlake.sources.site import PAGE_KEY, page_state, parse_attempts
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import (
    SCHEMAS,
    column_names,
    filter_by_run,
    read_table,
    list_run_times,
)
from chartlake.sources.web import Transport, is_fatal

log = logging.getLogger(__name__)

PAGES_FILE = "album_pages.parquet"
REPAIRED_SCHEMA = f"{SCHEMAS['album_pages']}, first_state string, requests int, final_state string, album_rows bigint"


@dataclass(frozen=True)
class AttemptReplayTransport:
    """A transport that replays one run, returning a page's first fetch for `attempt` 1 and its last for a retry.

    Pages are joined on `key`, and each response keeps its recorded `fetch_id`.
    """

    recorded: DataFrame
    key: tuple[str, ...] = PAGE_KEY

    def __call__(self, requests: DataFrame) -> DataFrame:
        fetches = self.recorded.select(
            *self.key, "fetch_id", "fetched_at", "status", "error", "html"
        )
        sort_key = when(col("attempt") == 1, col("fetch_id")).otherwise(
            bitwise_not("fetch_id")
        )
        # Joining and grouping on the same key shuffles the page bodies only once.
        candidates = requests.join(fetches, list(self.key), "left").withColumn(
            "turn", nvl(sort_key, lit(0))
        )
        return keep_first(candidates, self.key, ["turn"]).drop("turn")


def read_latest_crawl(store: SnapshotStore, before: datetime) -> DataFrame:
    """Read the pages of the latest completed crawl earlier than `before`, if there is one."""
    crawls_store = store.under("crawls")
    completed_labels = crawls_store.folder.marked_folders("", f"{PAGES_FILE}/_SUCCESS")
    earlier_labels = sorted(
        label for label in completed_labels if label < run_label(before)
    )
    return crawls_store.read(
        [f"{label}/{PAGES_FILE}" for label in earlier_labels[-1:]],
        SCHEMAS["album_pages"],
    )


def crawl_with_repair(
    store: SnapshotStore, seed_pages: DataFrame, transport: Transport, run_ts: datetime
) -> DataFrame:
    """Fetch `seed_pages` and every page of the previous stored crawl, and store one response per page.

    A valid first response is kept. Any other page is retried once and keeps the second response. The transport
    receives each request's `attempt` and assigns each response a `fetch_id`. A page with no response stays in the
    crawl with a null `fetch_id`, so ingestion skips it and the next crawl requests it again.
    """
    sources = {"known": read_latest_crawl(store, run_ts), "listed": seed_pages}
    urls = union_batches(
        {name: pages.select(*PAGE_KEY, "url") for name, pages in sources.items()},
        "source",
    )
    requests = (
        keep_last(urls, PAGE_KEY, ["source", "url"])
        .drop("source")
        .withColumn("run_ts", timestamp_ntz_literal(run_ts))
    )

    def fetch_pages(page_requests: DataFrame, attempt: int) -> DataFrame:
        responses = transport(page_requests.withColumn("attempt", lit(attempt)))
        parsed = parse_attempts(
            responses.withColumn("body", col("html"))
        ).withColumnRenamed("body", "html")
        return parsed.withColumn(
            "fetch_id", when(isnotnull("fetched_at"), col("fetch_id"))
        ).select(
            *column_names("album_pages"),
            (page_state() if attempt == 1 else col("first_state")).alias("first_state"),
            col("attempt").alias("requests"),
            page_state().alias("final_state"),
            when(is_fatal(), 0)
            .otherwise(col("album_rows"))
            .cast("bigint")
            .alias("album_rows"),
            xxhash64("html").alias("body_hash"),
        )

    crawl_store = get_crawl_store(store, run_ts)
    with scratch_space(store.spark) as checkpoint:
        first_attempts = checkpoint(fetch_pages(requests, 1))
        is_valid = col("first_state") == "sound"
        retries = fetch_pages(
            first_attempts.filter(~is_valid).select(*requests.columns, "first_state"), 2
        )
        final_attempts = crawl_store.write(
            first_attempts.filter(is_valid).unionByName(retries), PAGES_FILE
        )
    _report(crawl_store, final_attempts, run_ts)
    return final_attempts


def crawl_repair_job(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Replay every recorded crawl, retrying failed or invalid pages once. Return the outcome for each page."""
    store = open_store(spark, settings)
    recorded_pages = read_table(spark, data_dir, "album_pages")
    run_times = list_run_times(recorded_pages)
    for run_ts in run_times:
        crawl_with_repair(
            store,
            filter_by_run(recorded_pages, run_ts),
            AttemptReplayTransport(filter_by_run(recorded_pages, run_ts)),
            run_ts,
        )
    repaired = store.under("crawls").read(
        [f"{run_label(run_ts)}/{PAGES_FILE}" for run_ts in run_times], REPAIRED_SCHEMA
    )
    return repaired.select(
        "run_ts",
        *PAGE_KEY,
        "first_state",
        "requests",
        "final_state",
        "fetch_id",
        "album_rows",
    )


def _report(
    crawl_store: SnapshotStore, final_attempts: DataFrame, run_ts: datetime
) -> None:
    failure_counts = Counter(
        dict(
            final_attempts.filter(col("requests") > 1)
            .groupBy("final_state")
            .count()
            .collect()
        )
    )
    repaired_count = failure_counts.pop("sound", 0)
    crawl_store.folder.write_json(
        "repair.json",
        {"repaired_pages": repaired_count, "unsound_pages": failure_counts},
    )
    level = logging.WARNING if failure_counts else logging.INFO
    log.log(
        level,
        "The crawl of %s repaired %d pages, and %d stay unsound.",
        run_ts,
        repaired_count,
        failure_counts.total(),
    )
