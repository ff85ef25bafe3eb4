"""Ingest crawls incrementally: parse only changed pages and carry other rows forward from the previous snapshot."""

from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, nvl, sha2, unhex

from chartlake.lake import Lake, open_lake
from chartlake.operators.ordering import with_row_order
from chartlake.operators.reshape import union_batches
from chartlake.plans.bronze import TEXTS, serve_bronze, write_bronze
from chartlake.plans.crawl_records import Crawl, CrawlReportStore, Landing, list_crawls
from chartlake.runtime import write_scratch
from chartlake.settings import Settings
from chartlake.sources.html_tables import explode_records
from chartlake.sources.layers import read_bronze
from chartlake.sources.site import (
    ALBUM_LIST_LAYOUT,
    PAGE_KEY,
    get_final_attempts,
    parse_successful_fetches,
)
from chartlake.sources.tables import filter_by_run, read_table
from chartlake.sources.web import is_ok


class _CrawlContent(NamedTuple):
    """A crawl's album rows, and the `fetch_id` and body `digest` of each successfully fetched page."""

    rows: DataFrame
    digests: DataFrame


def land_changed_pages(lake: Lake, pages: DataFrame) -> Landing:
    """Ingest crawls like `land_crawls`, without reparsing pages that are unchanged since the last landed crawl.

    Each snapshot is still complete, and each row's `origin` is 'parsed' or 'carried'. Changes are detected by
    comparing SHA-256 digests of the page bodies.
    """
    store = lake.store
    report_store = CrawlReportStore(lake.store)
    crawls = list_crawls(pages)
    pending = report_store.pending(crawls)
    report_store.keep_skipped_pages(pages, pending)

    def read_crawl_rows(crawl: Crawl) -> DataFrame:
        return filter_by_run(read_bronze(store, [crawl.key]), crawl.run_ts)

    baseline = _CrawlContent(
        read_bronze(store, []), _compute_page_digests(pages.limit(0))
    )
    # Runs within the same second share a snapshot key, so they are written together.
    for key, group in groupby(crawls, lambda crawl: crawl.key):
        valid_rows_by_crawl, metrics = {}, {}
        for crawl in group:
            if crawl not in pending:
                if report_store.has_landed(crawl):
                    baseline = _CrawlContent(
                        read_crawl_rows(crawl),
                        _compute_page_digests(filter_by_run(pages, crawl.run_ts)),
                    )
            elif crawl.fatal_pages:
                metrics[crawl] = {}
            else:
                content, metrics[crawl] = _parse_changed_pages(
                    filter_by_run(pages, crawl.run_ts), crawl, baseline
                )
                if not metrics[crawl]["incomplete_rows"]:
                    valid_rows_by_crawl[crawl], baseline = content.rows, content
        if valid_rows_by_crawl:
            rows = with_row_order(
                reduce(DataFrame.unionByName, valid_rows_by_crawl.values()),
                ["run_ts", *PAGE_KEY, "row_no"],
            )
            write_bronze(
                store,
                rows,
                run_times := [crawl.run_ts for crawl in valid_rows_by_crawl],
            )
            serve_bronze(lake, read_bronze(store, [key]), run_times)
            baseline = baseline._replace(rows=read_crawl_rows(max(valid_rows_by_crawl)))
        for crawl in metrics:
            report_store.settle(crawl, crawl in valid_rows_by_crawl, **metrics[crawl])
    return report_store.outcome(crawls)


def bronze_incremental_landing(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Ingest every valid crawl, parsing only its new and changed pages. Return the rows with their origin."""
    lake = open_lake(spark, settings)
    landed = land_changed_pages(lake, read_table(spark, data_dir, "album_pages")).rows(
        lake.store
    )
    return landed.select(
        "run_ts",
        *PAGE_KEY,
        "row_no",
        *TEXTS,
        nvl("origin", lit("parsed")).alias("origin"),
    )


def _compute_page_digests(pages: DataFrame) -> DataFrame:
    attempts = pages.select(
        "run_ts",
        *PAGE_KEY,
        "fetch_id",
        "status",
        unhex(sha2("html", 256)).alias("digest"),
    )
    return (
        get_final_attempts(attempts)
        .filter(is_ok())
        .select("run_ts", *PAGE_KEY, "fetch_id", "digest")
    )


def _parse_changed_pages(
    pages: DataFrame, crawl: Crawl, baseline: _CrawlContent
) -> tuple[_CrawlContent, dict[str, int]]:
    """Return a crawl's content and its counts of parsed pages, carried-forward pages and incomplete rows."""
    baseline_digests = baseline.digests.select(
        *PAGE_KEY, "digest", lit(True).alias("unchanged")
    )
    compared = write_scratch(
        _compute_page_digests(pages).join(
            baseline_digests, [*PAGE_KEY, "digest"], "left"
        )
    )
    changed = write_scratch(compared.filter(isnull("unchanged")).select("fetch_id"))
    parsed = write_scratch(
        parse_successful_fetches(
            pages.join(changed, "fetch_id", "semi"),
            ALBUM_LIST_LAYOUT,
            "run_ts",
            *PAGE_KEY,
        )
    )
    parsed_page_count, incomplete_row_count = parsed.agg(
        count("*"), F.sum(ALBUM_LIST_LAYOUT.incomplete_records())
    ).first()

    unchanged = compared.filter("unchanged").select("run_ts", *PAGE_KEY)
    carried_forward = baseline.rows.select(*PAGE_KEY, "row_no", *TEXTS).join(
        unchanged, list(PAGE_KEY)
    )
    rows = union_batches(
        {
            "parsed": explode_records(parsed.drop("fetch_id")),
            "carried": carried_forward,
        },
        "origin",
    )
    metrics = {
        "parsed_pages": parsed_page_count,
        "carried_pages": crawl.ok_pages - parsed_page_count,
    }
    return _CrawlContent(rows, compared), {
        **metrics,
        "incomplete_rows": incomplete_row_count or 0,
    }
