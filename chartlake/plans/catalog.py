"""Build the chart catalogue, `charts_data`. It describes the charts but has no join key to the star schema."""

import logging
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    size,
    to_json,
    when,
    xxhash64,
)

from chartlake.functions.naming import gold_key
from chartlake.lake import open_store
from chartlake.operators.constraints import any_null, split_incomplete
from chartlake.operators.dedup import keep_first, keep_last
from chartlake.operators.ordering import number_rows
from chartlake.runtime import materialize, run_concurrently
from chartlake.settings import Settings
from chartlake.sources.html_tables import explode_records
from chartlake.sources.site import CHART_LIST_LAYOUT, parse_successful_fetches
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import read_table
from chartlake.sources.web import is_fatal

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Catalog:
    """A single fetch of the catalogue page. `page` holds its parsed rows and is empty if the page was skipped.

    `failed` holds the fetches from later runs that ended in a connection error.
    """

    fetch: Row | None
    page: DataFrame
    failed: tuple[Row, ...] = ()

    @classmethod
    def newest(cls, pages: DataFrame) -> "Catalog":
        """Load the catalogue from the latest run whose final fetch was not fatal. Only that fetch is parsed."""
        attempts = pages.select(
            "run_ts", "fetch_id", "status", "error", is_fatal().alias("fatal")
        )
        final_attempts = sorted(
            keep_last(attempts, ["run_ts"], ["fetch_id"]).collect(), reverse=True
        )
        failed = tuple(takewhile(lambda attempt: attempt.fatal, final_attempts))
        fetch = next(iter(final_attempts[len(failed) :]), None)
        selected_page = pages.filter(col("fetch_id") == (fetch and fetch.fetch_id))
        return cls(
            fetch,
            materialize(
                parse_successful_fetches(selected_page, CHART_LIST_LAYOUT, "run_ts")
            ),
            failed,
        )

    def charts(self) -> DataFrame:
        """Return the complete rows, including duplicates, numbered from 1 in document order."""
        numbered = explode_records(_drop_incomplete_records(self.page), "chart_id")
        return numbered.select(
            col("chart_id").cast("bigint"), *CHART_LIST_LAYOUT.fields
        )

    def fingerprint(self) -> list[int]:
        """Hash the parsed rows for change detection between fetches."""
        return [
            digest
            for digest, in self.page.select(xxhash64(to_json("records"))).collect()
        ]

    def report(self, store: SnapshotStore) -> None:
        """Log failed runs, a skipped page or a missing table, and write any rejected rows to the store."""
        for fetch in self.failed:
            log.error(
                "The catalogue request of %s failed (%s), so an earlier one counts.",
                fetch.run_ts,
                fetch.error,
            )
        if self.fetch is None or self.fetch.status != 200:
            log.error(
                "The catalogue page was skipped, so charts_data is empty: %s",
                self.fetch,
            )
            return
        row_count, rejected_count = self.page.select(
            size("records"), CHART_LIST_LAYOUT.incomplete_records()
        ).first()
        if not row_count:
            log.error(
                "Catalogue fetch %d has no chart table, or only its header.",
                self.fetch.fetch_id,
            )
        if rejected_count:
            log.warning(
                "Catalogue fetch %d: %d of %d rows lack a cell.",
                self.fetch.fetch_id,
                rejected_count,
                row_count,
            )
            store.under("reports/skipped_charts").write(
                get_rejected_rows(self.page), str(self.fetch.fetch_id)
            )


def get_rejected_rows(parsed_pages: DataFrame) -> DataFrame:
    """Return the catalogue rows that have missing cells, with the CSS classes of those cells."""
    _, incomplete = split_incomplete(
        explode_records(parsed_pages), CHART_LIST_LAYOUT.fields
    )
    missing_cells = CHART_LIST_LAYOUT.missing_cells().alias("missing_cells")
    return incomplete.select(
        "fetch_id", "row_no", "run_ts", col("name").alias("chart_name"), missing_cells
    )


def detect_field_changes(pages: DataFrame) -> DataFrame:
    """Return field-level changes between consecutive usable fetches. Values are null where a chart is absent."""
    parsed_pages = _drop_incomplete_records(
        parse_successful_fetches(pages, CHART_LIST_LAYOUT, "run_ts")
    )
    non_empty_pages = materialize(parsed_pages.filter(size("records") > 0))
    versions = number_rows(
        non_empty_pages, ["run_ts", "fetch_id"], "version", keep=["fetch_id", "records"]
    )
    charts = keep_first(
        explode_records(versions.drop("fetch_id")), ["version", "name"], ["row_no"]
    )
    field_values = charts.unpivot(
        ["version", "name"], CHART_LIST_LAYOUT.fields[1:], "field_name", "value"
    )
    # Emit each value twice: as the new value for its own version and as the old value for the next version.
    exploded = field_values.withColumn("age", explode(array(lit(0), lit(1))))
    compared = exploded.groupBy(
        (col("version") + col("age")).alias("version"), "name", "field_name"
    ).agg(
        F.max(when(col("age") == 1, col("value"))).alias("old_value"),
        F.max(when(col("age") == 0, col("value"))).alias("new_value"),
    )
    return (
        compared.filter(
            (col("version") > 1) & ~col("old_value").eqNullSafe(col("new_value"))
        )
        .join(versions.select("version", "fetch_id"), "version")
        .select(
            "fetch_id",
            col("name").alias("chart_name"),
            "field_name",
            "old_value",
            "new_value",
        )
    )


def chart_catalog_job(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish `charts_data` from the latest fetch, falling back to the previous run on a connection error.

    Any other response without a chart table produces an empty table with the full schema.
    """
    store = open_store(spark, settings)
    catalog = Catalog.newest(read_table(spark, data_dir, "catalog_pages"))
    if catalog.fetch is None:
        catalog.report(store)
        return catalog.charts()
    key = gold_key("charts_data", catalog.fetch.run_ts)
    stored_charts, _ = run_concurrently(
        spark, lambda: store.write(catalog.charts(), key), lambda: catalog.report(store)
    )
    return stored_charts


def catalog_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected catalogue rows from each fetch, with their missing cells."""
    pages = read_table(spark, data_dir, "catalog_pages")
    return get_rejected_rows(
        parse_successful_fetches(pages, CHART_LIST_LAYOUT, "run_ts")
    )


def catalog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's change history across fetches, which the daily overwrite would otherwise hide."""
    return detect_field_changes(read_table(spark, data_dir, "catalog_pages"))


def _drop_incomplete_records(parsed_pages: DataFrame) -> DataFrame:
    complete_records = F.filter(
        "records",
        lambda record: ~any_null([record[field] for field in CHART_LIST_LAYOUT.fields]),
    )
    return parsed_pages.withColumn("records", complete_records)
