"""Crawl metadata available before parsing, and the persisted status of each crawl's last ingestion."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from chartlake.functions.naming import bronze_key, run_label_column, run_label
from chartlake.operators.fingerprints import checksum
from chartlake.sources.layers import read_bronze
from chartlake.sources.site import PAGE_KEY, get_final_attempts
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import filter_by_runs
from chartlake.sources.web import is_fatal, is_ok

log = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class Crawl:
    """Fetch counts for one run. A late-arriving page or a retry changes the `fingerprint`; a duplicate doesn't."""

    run_ts: datetime
    pages: int
    ok_pages: int
    fatal_pages: int
    fingerprint: str

    @property
    def key(self) -> str:
        return bronze_key(self.run_ts)

    @property
    def skipped_pages(self) -> int:
        return self.pages - self.ok_pages


@dataclass(frozen=True)
class Landing:
    """The result of ingesting crawls: the landed runs, the rejected runs and the number of skipped pages."""

    runs: list[datetime]
    failed_runs: list[str]
    skipped_pages: int

    @property
    def keys(self) -> list[str]:
        return sorted({bronze_key(run_ts) for run_ts in self.runs})

    def rows(self, store: SnapshotStore) -> DataFrame:
        """Read the rows of the landed runs from their bronze snapshots."""
        return filter_by_runs(read_bronze(store, self.keys), self.runs)


def list_crawls(pages: DataFrame) -> list[Crawl]:
    """List the crawls in a page table, oldest first, without reading page bodies."""
    attempts = pages.drop("html")
    aggregations = (
        count("*"),
        count_if(is_ok()),
        count_if(is_fatal()),
        checksum(attempts.columns),
    )
    return sorted(
        Crawl(*row)
        for row in get_final_attempts(attempts)
        .groupBy("run_ts")
        .agg(*aggregations)
        .collect()
    )


@dataclass(frozen=True)
class CrawlReportStore:
    """Reports for landed and rejected crawls. Each report is written last, so it is also a completion marker."""

    store: SnapshotStore

    def pending(self, crawls: Sequence[Crawl]) -> list[Crawl]:
        """Return crawls that are new, changed or missing their snapshot, plus any that share their snapshot key."""
        pending_keys = {crawl.key for crawl in crawls if not self._is_settled(crawl)}
        return [crawl for crawl in crawls if crawl.key in pending_keys]

    def has_landed(self, crawl: Crawl) -> bool:
        return self._report(crawl).get("lands", False)

    def keep_skipped_pages(self, pages: DataFrame, crawls: Sequence[Crawl]) -> None:
        """Write the pages these crawls skipped to the store, since there may be too many to log."""
        skipped_store = self.store.under("reports/skipped_pages")
        existing_reports = skipped_store.finished()
        run_times = [
            crawl.run_ts
            for crawl in crawls
            if crawl.skipped_pages or run_label(crawl.run_ts) in existing_reports
        ]
        attempts = filter_by_runs(pages, run_times).select(
            "run_ts", *PAGE_KEY, "url", "fetch_id", "status", "error"
        )
        skipped_store.write_each(
            get_final_attempts(attempts).filter(~is_ok()),
            run_label_column("run_ts"),
            [*map(run_label, run_times)],
        )

    def settle(self, crawl: Crawl, lands: bool, **metrics: int) -> None:
        """Record a crawl's final status: either rejected, or stored and served."""
        if lands:
            self.store.write_note(
                crawl.key, [*(self.store.read_note(crawl.key) or ()), crawl.fingerprint]
            )
        if crawl.skipped_pages:
            log.warning(
                "The crawl of %s skipped %d of %d pages.",
                crawl.run_ts,
                crawl.skipped_pages,
                crawl.pages,
            )
        report = {
            **metrics,
            **asdict(crawl),
            "skipped_pages": crawl.skipped_pages,
            "lands": lands,
        }
        self.store.folder.write_json(_report_path(crawl), report)

    def outcome(self, crawls: Sequence[Crawl]) -> Landing:
        """Summarize processed crawls and log an error for each rejected one."""
        landed_runs = [crawl.run_ts for crawl in crawls if self.has_landed(crawl)]
        failed_runs = [
            str(crawl.run_ts) for crawl in crawls if crawl.run_ts not in landed_runs
        ]
        for run_ts in failed_runs:
            log.error(
                "The crawl of %s has a fatal fetch or a broken row. None of it was landed.",
                run_ts,
            )
        return Landing(
            landed_runs, failed_runs, sum(crawl.skipped_pages for crawl in crawls)
        )

    def _is_settled(self, crawl: Crawl) -> bool:
        report = self._report(crawl)
        if report.get("fingerprint") != crawl.fingerprint:
            return False
        return not report["lands"] or crawl.fingerprint in (
            self.store.read_note(crawl.key) or ()
        )

    def _report(self, crawl: Crawl) -> dict:
        return self.store.folder.read_record(_report_path(crawl)) or {}


def _report_path(crawl: Crawl) -> str:
    return f"reports/crawls/{run_label(crawl.run_ts)}.json"
