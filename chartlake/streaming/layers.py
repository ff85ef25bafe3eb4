"""Streaming jobs that update the bronze, silver and gold layers as input arrives."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, max_by, struct

from chartlake.functions.naming import PRECISE_TIMESTAMP_FORMAT, bronze_key, gold_keys
from chartlake.functions.text import parse_ascii_int, strip_whitespace
from chartlake.lake import open_store
from chartlake.operators.joins import lookup_join
from chartlake.plans import bronze
from chartlake.plans.catalog import Catalog
from chartlake.plans.gold import ALBUM_COLUMN_MAPPING, write_gold
from chartlake.plans.silver import write_silver
from chartlake.runtime import run_concurrently, write_scratch
from chartlake.settings import Settings
from chartlake.sources.html_tables import explode_records, parse_records
from chartlake.sources.layers import read_silver
from chartlake.sources.site import ALBUM_LIST_LAYOUT
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import (
    ALBUM_KEY,
    SCHEMAS,
    get_latest_run_time,
    filter_by_run,
    read_table,
)
from chartlake.sources.web import is_ok
from chartlake.star import Star
from chartlake.streaming.feeds import (
    StreamJob,
    deduplicate_within_batches,
    deduplicate_stream,
    stream_table,
)

ITEM_KEY = (*ALBUM_KEY, "entry_text")
_LINEAGE_FILE = "built_from.json"


@dataclass(frozen=True)
class GoldRefresh:
    """Stages micro-batches of the latest bronze run and rebuilds the star schema when it is stale.

    IDs depend on all rows of a run, so the star schema needs a full rebuild rather than an incremental update.
    Output names are derived from the run and batch, so replays are idempotent. Batches of older runs are skipped.
    """

    store: SnapshotStore
    received: SnapshotStore
    catalog_pages: DataFrame
    trim_tokens: bool = False
    match_year: bool = False

    def receive(self, batch_df: DataFrame, batch_id: int) -> None:
        if run_ts := get_latest_run_time(batch_df):
            batch_key = f"{run_ts:{PRECISE_TIMESTAMP_FORMAT}}-{batch_id:012d}"
            if batch_key >= max(self.received.finished(), default=batch_key):
                self.received.write(filter_by_run(batch_df, run_ts), batch_key)

    def catch_up(self) -> Star:
        """Return the latest run's star schema, built once for all its staged batches. Empty if no rows have arrived."""
        run_prefix, _, _ = max(self.received.finished(), default="").partition("-")
        if not run_prefix:
            return Star.empty(self.store.spark)
        run_ts = datetime.strptime(run_prefix, PRECISE_TIMESTAMP_FORMAT)
        batch_keys = list(self.received.finished(run_prefix))
        if self.received.folder.read_record(_LINEAGE_FILE) != batch_keys:
            bronze_df = self.received.read(batch_keys, SCHEMAS["bronze_rows"])
            silver_keys, catalog = run_concurrently(
                self.store.spark,
                lambda: write_silver(
                    self.store, bronze_df, [bronze_key(run_ts)], self.trim_tokens
                ),
                lambda: Catalog.newest(self.catalog_pages),
            )
            write_gold(
                self.store,
                read_silver(self.store, silver_keys),
                catalog,
                run_ts,
                self.match_year,
            )
            self.received.folder.write_json(_LINEAGE_FILE, batch_keys)
        return Star.stored(self.store, gold_keys(run_ts))


def get_known_items(star: Star) -> DataFrame:
    """Return the distinct (album, trimmed chart entry) pairs referenced by the fact table."""
    fact_keys_df = star.facts.select("album_id", "parada_id").distinct()
    joined_df = fact_keys_df.join(star.entries, "parada_id").join(
        star.albums, "album_id"
    )
    return (
        joined_df.select(
            *ALBUM_COLUMN_MAPPING.values(), strip_whitespace("entrada_parada")
        )
        .toDF(*ITEM_KEY)
        .distinct()
    )


def find_new_items(silver: DataFrame, known: DataFrame) -> DataFrame:
    """Return the deduplicated silver stream items not in `known`. Known items never enter the state store."""
    items_df = silver.select(
        *ALBUM_KEY, strip_whitespace("entrada_parada").alias("entry_text")
    )
    batch_deduplicated_df = deduplicate_within_batches(
        items_df.filter(col("entry_text") != ""), ITEM_KEY
    )
    return lookup_join(batch_deduplicated_df, known, ITEM_KEY, "anti").dropDuplicates(
        list(ITEM_KEY)
    )


def aggregate_album_states(rows: DataFrame) -> DataFrame:
    """Compute each album's latest values and running aggregates, independent of arrival order."""
    latest_run_then_first_row = struct("run_ts", bitwise_not("row_id"))
    states_df = rows.groupBy(*ALBUM_KEY).agg(
        F.max("run_ts").alias("last_run_ts"),
        max_by(
            struct("posicao", "entradas_nas_paradas"), latest_run_then_first_row
        ).alias("latest"),
        F.min(parse_ascii_int("posicao")).alias("best_rank"),
        count("*").alias("sightings"),
    )
    return states_df.select(
        *ALBUM_KEY, "last_run_ts", "latest.*", "best_rank", "sightings"
    )


def stream_pages_to_bronze(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Parse pages as they arrive and append each fetch's rows exactly once. Returns the complete rows.

    Incomplete rows go to the table's `quarantined=true` partition, so valid and quarantined rows share one commit.
    """
    pages_df = stream_table(spark, data_dir, "album_pages", settings).filter(is_ok())
    parsed_df = parse_records(
        pages_df.select("fetch_id", "run_ts", "page_year", "html"), ALBUM_LIST_LAYOUT
    )
    records_df = explode_records(
        deduplicate_stream(parsed_df, ["fetch_id"])
    ).withColumn("missing_cells", ALBUM_LIST_LAYOUT.missing_cells())
    job = StreamJob.named(spark, "bronze", settings)
    bronze_df = job.append(
        records_df.withColumn("quarantined", col("missing_cells") != ""),
        ["quarantined"],
    )
    return bronze_df.filter(~col("quarantined")).select(
        "fetch_id", "row_no", "run_ts", "page_year", *bronze.TEXTS
    )


def stream_refresh_gold(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Rebuild silver and the star schema whenever rows of the latest bronze run arrive. Returns the fact table."""
    settings = settings or Settings.from_session(spark)
    store = open_store(spark, settings)
    job_store = store.under("streams/gold")
    catalog_pages_df = read_table(spark, data_dir, "catalog_pages")
    refresh = GoldRefresh(
        store,
        job_store.under("received"),
        catalog_pages_df,
        settings.trim_tokens,
        settings.match_year,
    )
    StreamJob(job_store, settings).for_each_batch(
        stream_table(spark, data_dir, "bronze_rows", settings), refresh.receive
    )
    return refresh.catch_up().facts


def stream_new_chart_entries(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Emit each album chart entry missing from the served star schema once, when it first appears in silver."""
    known_items_df = write_scratch(get_known_items(Star.served(spark, data_dir)))
    new_items_df = find_new_items(
        stream_table(spark, data_dir, "silver_rows", settings), known_items_df
    )
    return StreamJob.named(spark, "new_entries", settings).append(new_items_df)


def stream_album_state(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Upsert each album's latest position and entry list from bronze rows that may arrive out of order."""
    states_df = aggregate_album_states(
        stream_table(spark, data_dir, "bronze_rows", settings)
    )
    return StreamJob.named(spark, "album_state", settings).upsert(states_df, ALBUM_KEY)
