"""Incremental loads that extend existing tables, keeping surrogate keys stable across runs.

Results are written to the store under the names of the tables they supersede. Inputs are never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnotnull, lit, nvl

from chartlake.functions.times import timestamp_ntz_literal
from chartlake.lake import open_store
from chartlake.operators.dedup import keep_first, keep_last
from chartlake.operators.dimensions import (
    DimensionUpdate,
    extend_dimension,
    get_max_key,
)
from chartlake.operators.joins import lookup_join
from chartlake.operators.ordering import number_rows
from chartlake.plans.gold import (
    FACT_COLUMNS,
    select_album_members,
    link_albums,
    link_artists,
    link_entries,
)
from chartlake.plans.silver import ENTRY_KEY
from chartlake.runtime import run_concurrently
from chartlake.settings import Settings
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import (
    ALBUM_KEY,
    filter_by_run,
    read_latest_run,
    read_table,
)
from chartlake.star import Star

CURRENT_SCHEMA = (
    "artista string, album string, ano string, entrada_parada string, posicao string, "
    "first_run_ts timestamp_ntz, last_run_ts timestamp_ntz, runs_seen bigint"
)
_TABLE_COPIES = ("even", "odd")


def extend_artists(artists: DataFrame, silver: DataFrame) -> DimensionUpdate:
    """Return the keys of all artists in `silver` and the new rows to add to the artist dimension."""
    incoming_artists = silver.withColumnRenamed("artista", "nome_artista")
    return extend_dimension(artists, incoming_artists, ["nome_artista"], "artista_id")


def merge_artists(artists: DataFrame, silver: DataFrame) -> DataFrame:
    """Return existing artists marked 'matched' or 'absent' against `silver`, plus new ones marked 'inserted'."""
    artist_update = extend_artists(artists, silver)
    matched = artist_update.keys.select("nome_artista", lit("matched").alias("state"))
    existing = lookup_join(artists, matched, ["nome_artista"]).fillna("absent", "state")
    return existing.unionByName(
        artist_update.added.withColumn("state", lit("inserted"))
    )


def merge_star(output: SnapshotStore, star: Star, silver: DataFrame) -> DataFrame:
    """Write `star` with the new dimension and fact rows from `silver`, and return the added facts as stored.

    Dimensions are written before facts, so an interrupted load leaves no orphaned facts.
    """
    artist_update, album_update, entry_update, max_fact_id = run_concurrently(
        output.spark,
        lambda: extend_artists(star.artists, silver),
        lambda: extend_dimension(
            select_album_members(star.albums), silver, ALBUM_KEY, "album_id"
        ),
        lambda: extend_dimension(star.entries, silver, ["entrada_parada"], "parada_id"),
        lambda: get_max_key(star.facts, "fact_id"),
    )
    joined = link_albums(
        link_entries(silver, entry_update.keys), album_update.keys, match_year=True
    )
    new_facts = _find_new_facts(joined.select("row_id", *FACT_COLUMNS), star.facts)
    added_albums = link_artists(album_update.added, artist_update.keys)

    added_facts, *_ = run_concurrently(
        output.spark,
        lambda: number_rows(
            new_facts, ["row_id"], "fact_id", keep=FACT_COLUMNS, after=max_fact_id
        ),
        lambda: output.write(
            star.artists.unionByName(artist_update.added), "served_artists.parquet"
        ),
        lambda: output.write(
            star.albums.unionByName(added_albums), "served_albums.parquet"
        ),
        lambda: output.write(
            star.entries.unionByName(entry_update.added), "served_entries.parquet"
        ),
    )
    facts = output.write(star.facts.unionByName(added_facts), "served_facts.parquet")
    return facts.filter(col("fact_id") > max_fact_id)


def merge_run(current: DataFrame, run: DataFrame) -> DataFrame:
    """Upsert a not-yet-merged silver run into the current table in a single shuffle. Runs may arrive out of order."""
    timestamp_cols = {"first_run_ts": col("run_ts"), "last_run_ts": col("run_ts")}
    combined = current.unionByName(
        run.withColumns(timestamp_cols).drop("run_ts"), allowMissingColumns=True
    )
    seen_in_run = isnotnull(F.max("row_id")).cast("bigint")
    history_aggs = {
        "first_run_ts": F.min("first_run_ts"),
        "runs_seen": nvl(F.max("runs_seen"), lit(0)) + seen_in_run,
    }
    ranked = combined.withColumn("precedence", bitwise_not("row_id"))
    return keep_last(
        ranked, ENTRY_KEY, ["last_run_ts", "precedence"], **history_aggs
    ).select(current.columns)


def merge_new_runs(store: SnapshotStore, silver: DataFrame) -> DataFrame:
    """Merge unprocessed runs into the current silver table one at a time and return the result.

    The table is double-buffered: each merge reads one copy, overwrites the other and checkpoints the runs it contains.
    An interruption loses at most one merge, late-arriving runs are still merged, and old versions do not accumulate.
    If a merged run has gained rows, all runs are reprocessed, provided that `silver` still contains them all.
    """
    checkpoints = [
        checkpoint for copy in _TABLE_COPIES if (checkpoint := store.read_note(copy))
    ]
    version, merged_counts = max(
        checkpoints, key=lambda checkpoint: checkpoint[0], default=(0, {})
    )
    source_counts = {
        str(run_ts): row_count
        for run_ts, row_count in sorted(silver.groupBy("run_ts").count().collect())
    }
    if any(
        row_count > merged_counts.get(run, row_count)
        for run, row_count in source_counts.items()
    ):
        if any(
            row_count > source_counts.get(run, 0)
            for run, row_count in merged_counts.items()
        ):
            raise ValueError(
                "A merged run has gained rows. Pass all merged runs, so that they can be merged again."
            )
        merged_counts = {}
    current = store.read(
        [_TABLE_COPIES[version % 2]] if merged_counts else [], CURRENT_SCHEMA
    )
    for run in [run for run in source_counts if run not in merged_counts]:
        version, merged_counts[run] = version + 1, source_counts[run]
        current = store.write(
            merge_run(current, filter_by_run(silver, datetime.fromisoformat(run))),
            _TABLE_COPIES[version % 2],
        )
        store.write_note(_TABLE_COPIES[version % 2], (version, merged_counts))
    latest_run_ts = max(map(datetime.fromisoformat, merged_counts), default=None)
    return current.withColumn(
        "is_current", col("last_run_ts") == timestamp_ntz_literal(latest_run_ts)
    )


def upsert_dim_artista(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Upsert the latest silver run's artists into the served dimension and return the merged table as stored."""
    artists = read_table(spark, data_dir, "served_artists")
    merged = merge_artists(artists, read_latest_run(spark, data_dir, "silver_rows"))
    return (
        open_store(spark, settings)
        .under_new("merged_artists")
        .write(merged, "served_artists.parquet")
    )


def merge_star_increment(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Merge the latest silver run's new album entries into the served star schema and return the added facts."""
    output = open_store(spark, settings).under_new("merged_star")
    return merge_star(
        output,
        Star.served(spark, data_dir),
        read_latest_run(spark, data_dir, "silver_rows"),
    )


def upsert_silver_current(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Upsert silver runs into a table with one row per album entry ever seen, holding its latest position."""
    current_store = open_store(spark, settings).under("silver_current")
    return merge_new_runs(current_store, read_table(spark, data_dir, "silver_rows"))


def _find_new_facts(incoming: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the first incoming row for each (album, entry) pair that is not already in `facts`."""
    join_keys = ["album_id", "parada_id"]
    return keep_first(incoming, join_keys, ["row_id"]).join(
        facts.select(*join_keys).distinct(), join_keys, "anti"
    )
