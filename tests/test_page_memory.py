"""Test that a Python worker holds only a few megabytes of pages at a time, regardless of task input size."""

from datetime import datetime

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from chartlake.audits.crawls import html_table_cells
from chartlake.plans.crawl_repair import crawl_repair_job
from chartlake.plans.history import union_bronze_batches
from chartlake.plans.site_run import site_to_served_star
from chartlake.plans.steps import extract_album_rows
from chartlake.runtime import session_options
from chartlake.streaming.layers import stream_pages_to_bronze
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_artist_fetch, write_tables

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
RUN_TS = datetime(2024, 1, 1)
NUM_PAGES = 80


def enforce_batch_size_limits(
    monkeypatch, max_input_bytes: int, max_output_bytes: int
) -> None:
    """Patch `mapInArrow` to fail the task if an input or output Arrow batch exceeds its byte limit."""
    map_in_arrow = DataFrame.mapInArrow

    def check_sizes(batches, max_bytes):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise ValueError(f"A batch has {batch.nbytes} bytes.")
            yield batch

    def map_with_limits(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: check_sizes(
                func(check_sizes(batches, max_input_bytes)), max_output_bytes
            ),
            schema,
        )

    monkeypatch.setattr(DataFrame, "mapInArrow", map_with_limits)


def test_large_batches_are_parsed_in_slices_without_changing_session_config(
    spark, tmp_path, monkeypatch
):
    # Synthetic pages with padded cells, one larger than a slice, followed by a page with a null body.
    texts = {
        page: f"{page}{'x' * (1_500_000 if page == 7 else 100_000)}"
        for page in range(NUM_PAGES)
    }
    bodies = {
        page: f"<table><td>{text}</td></table>" for page, text in texts.items()
    } | {NUM_PAGES: None}
    fetches = [
        (*make_artist_fetch(page, RUN_TS, "", page)[:-1], html)
        for page, html in bodies.items()
    ]
    enforce_batch_size_limits(monkeypatch, 64 * 2**20, 3 * 2**20)
    with session_options(spark, {ARROW_BATCH_BYTES_KEY: "64m"}):
        cells_df = html_table_cells(
            spark, write_tables(tmp_path, {"album_pages": fetches})
        )
        assert_same_rows(cells_df.select("fetch_id", "cell_text"), list(texts.items()))
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "64m"
