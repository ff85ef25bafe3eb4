"""Archiving, change detection and historical analysis across runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    char_length,
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    min_by,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from chartlake.functions.naming import BRONZE_PREFIX, bronze_key
from chartlake.functions.times import timestamp_ntz_literal
from chartlake.lake import open_store
from chartlake.operators.constraints import split_incomplete
from chartlake.operators.dedup import keep_first, keep_last
from chartlake.operators.ordering import number_rows, with_previous
from chartlake.operators.reshape import union_batches
from chartlake.plans.bronze import TEXTS, parse_crawls, write_bronze
from chartlake.runtime import materialize, create_small_table, write_scratch
from chartlake.settings import Settings
from chartlake.sources.html_tables import explode_records, parse_records
from chartlake.sources.layers import read_bronze
from chartlake.sources.site import ALBUM_LIST_LAYOUT, PAGE_KEY
from chartlake.sources.snapshots import SnapshotStore, source_key
from chartlake.sources.tables import (
    ALBUM_KEY,
    get_latest_run_time,
    filter_by_run,
    filter_by_runs,
    read_table,
    build_run_calendar,
    list_run_times,
)
from chartlake.sources.web import is_ok


def archive_runs(store: SnapshotStore, bronze: DataFrame) -> list[str]:
    """Publish each bronze run as a snapshot. Runs in the same second share a key, so only the latest is kept."""
    runs = list(
        {bronze_key(run_ts): run_ts for run_ts in list_run_times(bronze)}.values()
    )
    return write_bronze(store, filter_by_runs(bronze, runs), runs)


def build_bronze_inventory(store: SnapshotStore) -> DataFrame:
    """Return the row count and row ID range of each completed bronze snapshot, flagging the latest one."""
    latest_key = store.newest(BRONZE_PREFIX)
    keys = list(store.finished(BRONZE_PREFIX))
    snapshot_stats = (
        read_bronze(store, keys)
        .select(source_key().alias("snapshot_key"), "row_id")
        .groupBy("snapshot_key")
        .agg(
            count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    snapshots = create_small_table(
        store.spark, [(key,) for key in keys], "snapshot_key string"
    )
    inventory = snapshots.join(snapshot_stats, "snapshot_key", "left").fillna(
        0, "row_count"
    )
    return inventory.withColumn("is_newest", col("snapshot_key") == latest_key)


def detect_album_changes(bronze: DataFrame) -> DataFrame:
    """Return albums added, removed or changed between the last two runs, using a single aggregation."""
    *_, old_run, new_run = None, None, *list_run_times(bronze)

    def get_first_values(run_ts: Column) -> Column:
        values = struct("posicao", col("entradas_nas_paradas").alias("entries"))
        return min_by(values, when(col("run_ts") == run_ts, col("row_id")))

    comparison = (
        filter_by_runs(bronze, [old_run, new_run])
        .groupBy(*ALBUM_KEY)
        .agg(
            get_first_values(timestamp_ntz_literal(old_run)).alias("old"),
            get_first_values(timestamp_ntz_literal(new_run)).alias("new"),
        )
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    value_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in ("posicao", "entries")
        for side in ("old", "new")
    ]
    return comparison.filter(~col("old").eqNullSafe(col("new"))).select(
        *ALBUM_KEY, change_type.alias("change_type"), *value_cols
    )


def build_position_periods(bronze: DataFrame) -> DataFrame:
    """Collapse consecutive runs with the same album position into periods. `valid_to` is the next run (exclusive).

    Albums are first deduplicated to one row per run, so window partition size is bounded by the number of runs.
    """
    positions = keep_first(
        bronze.select(*ALBUM_KEY, "run_ts", "row_id", "posicao"),
        [*ALBUM_KEY, "run_ts"],
        ["row_id"],
    )
    # Gaps and islands: run number minus row number is constant across consecutive runs at the same position.
    island_id = col("run_no") - row_number().over(
        Window.partitionBy(*ALBUM_KEY, "posicao").orderBy("run_no")
    )
    return (
        positions.join(build_run_calendar(bronze), "run_ts")
        .withColumn("stretch", island_id)
        .groupBy(*ALBUM_KEY, "posicao", "stretch")
        .agg(
            F.min("run_ts").alias("valid_from"),
            max_by("next_run", "run_no").alias("valid_to"),
            count("*").alias("run_count"),
        )
        .select(*ALBUM_KEY, "valid_from", "valid_to", "posicao", "run_count")
    )


def detect_page_changes(pages: DataFrame) -> DataFrame:
    """Compare each successful fetch with the page's previous one. Shuffles content hashes rather than HTML."""
    content_cols = [
        unhex(sha2("html", 256)).alias("digest"),
        char_length("html").alias("chars"),
    ]
    fetches = (
        pages.filter(is_ok() & isnotnull("html"))
        .select("fetch_id", "run_ts", *PAGE_KEY, *content_cols)
        .distinct()
    )
    state = (
        when(isnull("previous_fetch_id"), "new")
        .when(col("digest") == col("previous_digest"), "same")
        .otherwise("changed")
    )
    return with_previous(
        fetches, PAGE_KEY, ["run_ts", "fetch_id"], ["fetch_id", "digest", "chars"]
    ).select(
        "fetch_id",
        *PAGE_KEY,
        "previous_fetch_id",
        state.alias("state"),
        (col("chars") - col("previous_chars")).alias("chars_delta"),
    )


def get_latest_usable_pages(pages: DataFrame) -> DataFrame:
    """Parse and return each page's latest fetch that has at least one album record and no incomplete records.

    The latest crawl covers nearly every page, so earlier crawls are parsed only for the pages still missing.
    """
    run_ts = get_latest_run_time(pages)
    fetches = pages.filter(is_ok()).select(*PAGE_KEY, "run_ts", "fetch_id", "html")
    latest_pages = materialize(
        _parse_latest_usable_fetches(filter_by_run(fetches, run_ts))
    )
    earlier_fetches = fetches.filter(col("run_ts") < timestamp_ntz_literal(run_ts))
    missing_pages = write_scratch(
        earlier_fetches.select(*PAGE_KEY)
        .distinct()
        .join(latest_pages, list(PAGE_KEY), "anti")
    )
    return latest_pages.unionByName(
        _parse_latest_usable_fetches(
            earlier_fetches.join(missing_pages, list(PAGE_KEY), "semi")
        )
    )


def consolidate_bronze(bronze: DataFrame, pages: DataFrame) -> DataFrame:
    """Union stored rows with complete rows from all crawls, numbered by run with stored rows first."""
    # Sorting samples its input, so checkpoint first to avoid parsing every page twice.
    parsed = materialize(parse_crawls(pages).select("run_ts", *PAGE_KEY, "records"))
    scraped, _ = split_incomplete(explode_records(parsed), TEXTS)
    combined = union_batches({"stored": bronze, "scraped": scraped}, "origin")
    sort_cols = ["run_ts", asc_nulls_last("row_id"), *PAGE_KEY, "row_no"]
    return number_rows(
        combined, sort_cols, "record_no", keep=["origin", "run_ts", "page_year", *TEXTS]
    )


def scan_latest_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Archive all bronze runs and read back the latest snapshot, as the silver task would."""
    store = open_store(spark, settings)
    archive_runs(store, read_table(spark, data_dir, "bronze_rows"))
    latest_snapshot = read_bronze(store, [store.newest(BRONZE_PREFIX)])
    return latest_snapshot.select(source_key().alias("snapshot_key"), "row_id", *TEXTS)


def bronze_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return albums added, removed or changed in the latest bronze run relative to the previous run."""
    return detect_album_changes(read_table(spark, data_dir, "bronze_rows"))


def album_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily bronze snapshots into an SCD Type 2 history of album positions."""
    return build_position_periods(read_table(spark, data_dir, "bronze_rows"))


def page_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetched page as new, same or changed, so that parsing can skip unchanged pages."""
    return detect_page_changes(read_table(spark, data_dir, "album_pages"))


def bronze_from_last_good_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bronze table from each page's latest usable fetch, falling back to earlier runs to fill gaps."""
    pages = get_latest_usable_pages(read_table(spark, data_dir, "album_pages"))
    return explode_records(pages).select(*PAGE_KEY, "row_no", "run_ts", *TEXTS)


def union_bronze_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored bronze history with newly scraped rows and assign consecutive record numbers."""
    return consolidate_bronze(
        read_table(spark, data_dir, "bronze_rows"),
        read_table(spark, data_dir, "album_pages"),
    )


def _parse_latest_usable_fetches(fetches: DataFrame) -> DataFrame:
    is_usable = (size("records") > 0) & (ALBUM_LIST_LAYOUT.incomplete_records() == 0)
    return keep_last(
        parse_records(fetches, ALBUM_LIST_LAYOUT).filter(is_usable),
        PAGE_KEY,
        ["run_ts", "fetch_id"],
    )
