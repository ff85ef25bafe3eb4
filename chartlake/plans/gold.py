"""Gold layer: the star schema. Surrogate keys follow silver row order, restart at 1 and are valid only per run."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartlake.functions.naming import gold_keys
from chartlake.lake import Lake, open_lake
from chartlake.operators.dimensions import build_dimension
from chartlake.operators.joins import lookup_join
from chartlake.operators.ordering import number_rows
from chartlake.plans.catalog import Catalog
from chartlake.runtime import run_concurrently
from chartlake.serving.tables import STAR_TABLES
from chartlake.settings import Settings
from chartlake.sources.layers import gold_publication
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import (
    ALBUM_KEY,
    filter_by_run,
    read_latest_run,
    read_table,
    require_newest_run_time,
)
from chartlake.star import Star

# Maps the `ALBUM_KEY` columns to their names in the album dimension.
ALBUM_COLUMN_MAPPING = {
    "artista": "artista",
    "album": "nome_album",
    "ano": "ano_lancamento",
}
ALBUM_COLUMNS = ("album_id", "nome_album", "artista_id", "artista", "ano_lancamento")
FACT_COLUMNS = ("album_id", "parada_id", "posicao")
FLAT_COLUMNS = (
    *("fact_id", "album_id", "artista_id", "parada_id"),
    *("nome_artista", "nome_album", "ano_lancamento", "entrada_parada", "posicao"),
)


def artist_dimension(silver: DataFrame) -> DataFrame:
    """Build `dim_artista` with a surrogate key for each distinct artist name."""
    return build_dimension(silver, ["artista"], "artista_id").withColumnRenamed(
        "artista", "nome_artista"
    )


def entry_dimension(silver: DataFrame) -> DataFrame:
    """Build `dim_parada` with a surrogate key for each distinct raw chart entry token."""
    return build_dimension(silver, ["entrada_parada"], "parada_id")


def album_keys(silver: DataFrame) -> DataFrame:
    """Assign an `album_id` to each distinct combination of artist, title and year."""
    return build_dimension(silver, ALBUM_KEY, "album_id")


def select_album_members(dimension: DataFrame) -> DataFrame:
    """Select the album dimension's surrogate and natural keys, using the silver column names."""
    return dimension.select(
        "album_id",
        *[
            col(dim_col).alias(silver_col)
            for silver_col, dim_col in ALBUM_COLUMN_MAPPING.items()
        ]
    )


def link_artists(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Join artist keys onto the album keys to produce the album dimension."""
    joined = lookup_join(albums, artists, {"artista": "nome_artista"})
    return joined.withColumnsRenamed(ALBUM_COLUMN_MAPPING).select(*ALBUM_COLUMNS)


def link_entries(silver: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up the `parada_id` for each row's chart entry token."""
    return lookup_join(silver, entries, ["entrada_parada"])


def link_albums(
    silver: DataFrame, albums: DataFrame, match_year: bool = False
) -> DataFrame:
    """Look up `album_id`. Without `match_year`, an artist and title present in k years fan out to k rows."""
    join_keys = ALBUM_KEY if match_year else ("artista", "album")
    return lookup_join(silver, albums.select("album_id", *join_keys), join_keys)


def build_album_dimension(silver: DataFrame) -> DataFrame:
    """Build `dim_album` directly from silver, generating the required artist keys."""
    albums, artists = run_concurrently(
        silver.sparkSession,
        partial(album_keys, silver),
        partial(artist_dimension, silver),
    )
    return link_artists(albums, artists)


def link_facts(
    silver: DataFrame, albums: DataFrame, entries: DataFrame, match_year: bool = False
) -> DataFrame:
    """Replace silver's natural keys with surrogate keys. The fan-out join runs last, when rows are narrowest."""
    joined = link_albums(link_entries(silver, entries), albums, match_year)
    return number_rows(joined, ["row_id", "album_id"], "fact_id", keep=FACT_COLUMNS)


def build_fact_table(silver: DataFrame, match_year: bool = False) -> DataFrame:
    """Build `fact_album_parada` directly from silver, generating the required dimension keys."""
    albums, entries = run_concurrently(
        silver.sparkSession,
        partial(album_keys, silver),
        partial(entry_dimension, silver),
    )
    return link_facts(silver, albums, entries, match_year)


def write_gold(
    store: SnapshotStore,
    silver: DataFrame,
    catalog: Catalog,
    run_ts: datetime,
    match_year: bool = False,
) -> dict[str, str]:
    """Build the five gold tables, publish them together under one run timestamp and return their snapshot keys.

    All IDs are assigned and staged in the shared folder first, so a failed build leaves any existing set with the
    same timestamp intact. Readers skip the set while its snapshots are being written.
    """
    artists, albums, entries, _ = run_concurrently(
        store.spark,
        lambda: artist_dimension(silver),
        lambda: album_keys(silver),
        lambda: entry_dimension(silver),
        lambda: catalog.report(store),
    )
    facts = link_facts(silver, albums, entries, match_year)
    tables = Star(
        artists, link_artists(albums, artists), entries, catalog.charts(), facts
    ).tables()
    keys = gold_keys(run_ts)
    with gold_publication(store, keys):
        run_concurrently(
            store.spark,
            *[partial(store.write, df, keys[name]) for name, df in tables.items()]
        )
    return keys


def serve_gold(
    lake: Lake,
    keys: Mapping[str, str],
    run_ts: datetime,
    on_replaced: Callable[[str], None] = lambda table: None,
) -> None:
    """Atomically replace the five serving tables with the given snapshots, never reverting to an earlier run."""
    tables = Star.stored(lake.store, keys).tables()
    lake.serving.replace(
        {STAR_TABLES[name]: df for name, df in tables.items()}, run_ts, on_replaced
    )


def gold_star_job(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and serve the latest silver run's star schema. Return the stored facts joined to their dimensions."""
    settings = settings or Settings.from_session(spark)
    silver, catalog_pages = (
        read_table(spark, data_dir, name) for name in ("silver_rows", "catalog_pages")
    )
    get_latest_run_ts = partial(require_newest_run_time, silver, "silver")
    run_ts, catalog = run_concurrently(
        spark, get_latest_run_ts, partial(Catalog.newest, catalog_pages)
    )
    lake = open_lake(spark, settings)
    keys = write_gold(
        lake.store, filter_by_run(silver, run_ts), catalog, run_ts, settings.match_year
    )
    serve_gold(lake, keys, run_ts)
    star = Star.stored(lake.store, keys)
    star.create_views()
    return star.album_entries().select(*FLAT_COLUMNS)


def build_dim_artista(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension for the latest silver run. Each spelling gets its own row, as does null."""
    return artist_dimension(read_latest_run(spark, data_dir, "silver_rows"))


def build_dim_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest silver run's album dimension, with artist keys and one row per artist, title and year."""
    return build_album_dimension(read_latest_run(spark, data_dir, "silver_rows"))


def build_dim_parada(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart entry dimension from the latest silver run's distinct tokens, untrimmed and unparsed."""
    return entry_dimension(read_latest_run(spark, data_dir, "silver_rows"))


def build_fact_album_parada(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest silver run's fact table. Each row joins to its artist and title in every release year."""
    return build_fact_table(read_latest_run(spark, data_dir, "silver_rows"))


def fact_matched_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest silver run's fact table with year in the join key, giving exactly one fact per row."""
    return build_fact_table(
        read_latest_run(spark, data_dir, "silver_rows"), match_year=True
    )
