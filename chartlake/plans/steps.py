"""Intermediate results of each layer, for tracing row lineage from source page to fact. Nothing is published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from chartlake.operators.dedup import get_first_occurrences, keep_first
from chartlake.operators.dimensions import get_min_keys
from chartlake.operators.joins import lookup_join
from chartlake.operators.ordering import number_rows
from chartlake.operators.reshape import split_to_columns, unpivot_slots
from chartlake.plans.gold import select_album_members, link_albums, link_entries
from chartlake.plans.silver import ENTRY_KEY
from chartlake.runtime import write_scratch
from chartlake.sources.html_tables import TableLayout, explode_records
from chartlake.sources.site import (
    ALBUM_LIST_LAYOUT,
    CHART_LIST_LAYOUT,
    PAGE_KEY,
    get_final_attempts,
    parse_successful_fetches,
    build_year_manifest,
)
from chartlake.sources.tables import ALBUM_KEY, read_table
from chartlake.sources.web import is_fatal, is_ok


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's manifest URL with its fetch count and last successful fetch time."""
    fetch_stats = (
        read_table(spark, data_dir, "album_pages")
        .groupBy("url")
        .agg(
            count_distinct("fetch_id").alias("fetches"),
            F.max(when(is_ok(), col("fetched_at"))).alias("last_ok_at"),
        )
    )
    return (
        build_year_manifest(spark).join(fetch_stats, "url", "left").fillna(0, "fetches")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final fetch attempt per run and page, flagging whether it is kept and whether it fails the run."""
    fetches = get_final_attempts(
        read_table(spark, data_dir, "album_pages").drop("html")
    )
    return fetches.select(
        "run_ts",
        *PAGE_KEY,
        "fetch_id",
        "status",
        is_ok().alias("kept"),
        is_fatal().alias("fatal")
    )


def extract_album_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unvalidated album rows from all successful fetches. Missing cells are null and listed by name."""
    return _extract_records(
        read_table(spark, data_dir, "album_pages"), ALBUM_LIST_LAYOUT
    )


def extract_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unvalidated catalog rows from all successful fetches. Missing cells are null and listed by name."""
    return _extract_records(
        read_table(spark, data_dir, "catalog_pages"), CHART_LIST_LAYOUT
    )


def entry_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bronze row's entry list into columns. The longest list determines the column count."""
    entry_lists = read_table(spark, data_dir, "bronze_rows").select(
        "row_id", "entradas_nas_paradas"
    )
    return split_to_columns(entry_lists, "entradas_nas_paradas")


def entries_from_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide entry columns into rows and join each entry back to its album."""
    bronze = read_table(spark, data_dir, "bronze_rows")
    row_key = ["row_id", "run_ts"]
    # Materialize the wide table. In a single plan, the optimizer would repeat the split for every column.
    wide = write_scratch(
        split_to_columns(
            bronze.select(*row_key, "entradas_nas_paradas"), "entradas_nas_paradas"
        )
    )
    unpivoted = unpivot_slots(wide, row_key, "entrada_parada")
    # Force a sort-merge join: Spark estimates the unpivoted data at the size of one column and would broadcast it.
    return (
        bronze.select(*row_key, "posicao", *ALBUM_KEY)
        .join(unpivoted.hint("merge"), row_key)
        .drop("run_ts")
    )


def silver_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver rows repeated by retried loads within each run, keeping the first occurrence."""
    return keep_first(
        read_table(spark, data_dir, "silver_rows"), ["run_ts", *ENTRY_KEY], ["row_id"]
    )


def first_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's first occurrence per silver run, which determines its surrogate key."""
    return get_first_occurrences(
        read_table(spark, data_dir, "silver_rows"), ["run_ts", "artista"]
    )


def first_album_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album's first occurrence per silver run, which determines its surrogate key."""
    return get_first_occurrences(
        read_table(spark, data_dir, "silver_rows"), ["run_ts", *ALBUM_KEY]
    )


def numbered_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive `record_no` to the full silver history, ordered by run and row ID."""
    return number_rows(
        read_table(spark, data_dir, "silver_rows"), ["run_ts", "row_id"], "record_no"
    )


def served_artist_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each silver row's artist key in the served dimension. Unmatched artists get null."""
    artists = get_min_keys(
        read_table(spark, data_dir, "served_artists"), ["nome_artista"], "artista_id"
    )
    silver = read_table(spark, data_dir, "silver_rows").select("row_id", "artista")
    return lookup_join(silver, artists, {"artista": "nome_artista"})


def served_album_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each silver row's served album keys by artist and title: one per release year, or null if unmatched."""
    albums = get_min_keys(
        select_album_members(read_table(spark, data_dir, "served_albums")),
        ALBUM_KEY,
        "album_id",
    )
    silver = read_table(spark, data_dir, "silver_rows").select(
        "row_id", "artista", "album"
    )
    return link_albums(silver, albums)


def served_entry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the served entry key for each silver row's raw token. Unmatched tokens get null."""
    entries = get_min_keys(
        read_table(spark, data_dir, "served_entries"), ["entrada_parada"], "parada_id"
    )
    return link_entries(
        read_table(spark, data_dir, "silver_rows").select("row_id", "entrada_parada"),
        entries,
    )


def _extract_records(pages: DataFrame, layout: TableLayout) -> DataFrame:
    records = explode_records(parse_successful_fetches(pages, layout))
    return records.withColumn("missing_cells", layout.missing_cells())
