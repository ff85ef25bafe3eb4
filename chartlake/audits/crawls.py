"""Reports on crawler fetches, for diagnosing why a run failed to land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartlake.functions.times import timestamp_ntz_literal
from chartlake.operators.dedup import keep_last
from chartlake.plans.bronze import run_verdicts
from chartlake.sources.html_tables import extract_cells
from chartlake.sources.site import (
    PAGE_KEY,
    get_final_attempts,
    deduplicate_successful_fetches,
    page_state,
    parse_attempts,
)
from chartlake.sources.tables import get_latest_run_time, filter_by_run, read_table


def page_totals(pages: DataFrame) -> DataFrame:
    """Return the final fetch attempt for each run and page, with row counts but without the parsed records."""
    return get_final_attempts(parse_attempts(pages).drop("records"))


def pages_to_refetch(pages: DataFrame) -> DataFrame:
    """Return pages with no valid fetch in the latest crawl, with a `reason` and a `blocks_landing` flag.

    A page is 'unrequested' if it appears only in earlier crawls. Page bodies from those crawls are not read.
    """
    run_ts = get_latest_run_time(pages)
    page_states = page_totals(filter_by_run(pages, run_ts)).select(
        *PAGE_KEY, "url", page_state().alias("reason")
    )
    last_requests = keep_last(
        pages.select(*PAGE_KEY, "run_ts", "fetch_id", "url"),
        PAGE_KEY,
        ["run_ts", "fetch_id"],
    )
    unrequested = last_requests.filter(
        col("run_ts") < timestamp_ntz_literal(run_ts)
    ).select(*PAGE_KEY, "url", lit("unrequested"))
    to_refetch = page_states.filter(col("reason") != "sound").union(unrequested)
    return to_refetch.withColumn(
        "blocks_landing", col("reason").isin("fatal", "incomplete")
    )


def crawl_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages to refetch so that the latest crawl lands complete, avoiding a full recrawl."""
    return pages_to_refetch(read_table(spark, data_dir, "album_pages"))


def landing_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each crawl's page outcomes and whether it passes the strict landing rules."""
    return run_verdicts(page_totals(read_table(spark, data_dir, "album_pages")))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all table cells from the fetched pages, for scraping new columns or inspecting layout changes."""
    return extract_cells(
        deduplicate_successful_fetches(read_table(spark, data_dir, "album_pages"))
    )
