"""End-to-end daily pipeline: crawl the site, build bronze, silver and gold, and serve the star schema."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from chartlake.functions.times import timestamp_ntz_literal, utc_now
from chartlake.lake import Lake, open_lake
from chartlake.operators.ordering import number_rows
from chartlake.plans.crawl import (
    get_crawl_store,
    read_recorded_pages,
    build_site_requests,
)
from chartlake.plans.crawl_repair import AttemptReplayTransport, crawl_with_repair
from chartlake.plans.daily import DailyRun, RunReport
from chartlake.runtime import create_small_table
from chartlake.serving.tables import FACTS, STAR_TABLES
from chartlake.settings import Settings
from chartlake.sources.folders import Folder
from chartlake.sources.site import CATALOG_PAGE, RECORDED_SITE_URL
from chartlake.sources.tables import (
    column_names,
    filter_by_run,
    read_table,
    list_run_times,
)
from chartlake.sources.web import HttpTransport, Transport
from chartlake.star import Star

log = logging.getLogger(__name__)

_PAGE_TABLES = ("album_pages", "catalog_pages")
_REQUEST_SCHEMA = "run_ts timestamp_ntz, url string, attempt int"
_LAST_FETCH_FILE = "crawls/last_fetch_id.json"


@dataclass(frozen=True)
class Site:
    """Pages to request in addition to the previous crawl's, and transports whose responses include a `fetch_id`."""

    pages: DataFrame
    catalog_url: str
    fetch_pages: Transport
    fetch_catalog: Transport

    @classmethod
    def recorded(
        cls, album_pages: DataFrame, catalog_pages: DataFrame, run_ts: datetime
    ) -> "Site":
        """Create a site that replays the responses recorded for one run."""
        pages = filter_by_run(album_pages, run_ts)
        catalog = filter_by_run(catalog_pages, run_ts)
        return cls(
            pages,
            RECORDED_SITE_URL + CATALOG_PAGE,
            AttemptReplayTransport(pages),
            AttemptReplayTransport(catalog, ("run_ts",)),
        )

    @classmethod
    def live(cls, requests: DataFrame, transport: Transport, root: Folder) -> "Site":
        """Create a site that sends the requests from `build_site_requests` through `transport`.

        Fetch IDs continue from the last one persisted under `root`.
        """

        def fetch_with_ids(batch: DataFrame) -> DataFrame:
            last_fetch_id = root.read_record(_LAST_FETCH_FILE) or 0
            batch = number_rows(batch, batch.columns, "fetch_id", after=last_fetch_id)
            root.write_json(_LAST_FETCH_FILE, last_fetch_id + batch.count())
            return transport(batch)

        is_catalog = col("page_table") == "catalog_pages"
        return cls(
            requests.filter(~is_catalog),
            requests.filter(is_catalog).first().url,
            fetch_with_ids,
            fetch_with_ids,
        )


def run_daily_pipeline(
    lake: Lake,
    site: Site,
    run_ts: datetime,
    trim_tokens: bool = False,
    match_year: bool = False,
) -> RunReport:
    """Fetch and store the pages for one daily run, then publish and serve its layers.

    A failed crawl aborts the run before bronze, and a catalog connection error aborts it before gold. In both cases
    the served star schema is unchanged. A rerun fetches again and rebuilds whatever the new responses change.
    """
    pages = crawl_with_repair(lake.store, site.pages, site.fetch_pages, run_ts)
    # The catalog request is not retried, so mark it as the final attempt.
    catalog_request = create_small_table(
        lake.store.spark, [(run_ts, site.catalog_url, 2)], _REQUEST_SCHEMA
    )
    catalog_response = (
        site.fetch_catalog(catalog_request)
        .filter(isnotnull("fetched_at"))
        .select(column_names("catalog_pages"))
    )
    catalog = get_crawl_store(lake.store, run_ts).write(
        catalog_response, "catalog_pages.parquet"
    )
    daily_run = DailyRun(
        lake, run_ts, trim_tokens=trim_tokens, match_year=match_year, needs_catalog=True
    )
    return daily_run.from_pages(pages, catalog)


def read_served_star(lake: Lake) -> Star:
    """Read the serving tables used by dashboards, or return an empty star schema if none has been served yet."""
    if lake.target.served_run(FACTS) is None:
        return Star.empty(lake.store.spark)
    return Star(*map(lake.target.read, STAR_TABLES.values()))


def site_to_served_star(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Run the pipeline end to end and return the served facts with the timestamp of the run that built them.

    With `site_url` or a `transport`, perform one live run, using any page tables in `data_dir` only to discover
    additional pages. Otherwise, replay each recorded run up to `run_time` with its original timestamp.
    """
    settings = settings or Settings.from_session(spark)
    lake = open_lake(spark, settings)
    options = (settings.trim_tokens, settings.match_year)
    if settings.site_url or transport:
        page_tables = [
            read_recorded_pages(spark, data_dir, name) for name in _PAGE_TABLES
        ]
        requests = build_site_requests(
            *page_tables, settings.site_url or RECORDED_SITE_URL
        )
        site = Site.live(
            requests,
            transport or HttpTransport(settings.site_connections),
            lake.store.folder,
        )
        run_daily_pipeline(lake, site, settings.run_time or utc_now(), *options)
    else:
        page_tables = [read_table(spark, data_dir, name) for name in _PAGE_TABLES]
        for run_ts in list_run_times(page_tables[0]):
            if run_ts <= (settings.run_time or run_ts):
                log.info(
                    "Replaying the recorded day %s. The site is not contacted.", run_ts
                )
                run_daily_pipeline(
                    lake, Site.recorded(*page_tables, run_ts), run_ts, *options
                )

    served_run_ts = timestamp_ntz_literal(lake.target.served_run(FACTS)).alias("run_ts")
    id_cols = [
        col(name).cast("bigint") for name in ("fact_id", "album_id", "parada_id")
    ]
    text_cols = (
        "posicao",
        "nome_artista",
        "nome_album",
        "ano_lancamento",
        "entrada_parada",
    )
    return (
        read_served_star(lake)
        .album_entries()
        .select(served_run_ts, *id_cols, *text_cols)
    )
