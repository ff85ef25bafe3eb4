"""Repair duplicate dimension rows and broken foreign keys in the served star schema without renumbering its IDs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, when

from chartlake.lake import open_store
from chartlake.operators.constraints import find_primary_key_violations
from chartlake.operators.dimensions import extend_dimension, get_min_keys
from chartlake.operators.joins import lookup_join
from chartlake.operators.reshape import union_batches
from chartlake.runtime import run_concurrently, write_scratch
from chartlake.serving.loader import BrokenKeys
from chartlake.settings import Settings
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import column_names, read_table

# Each dimension's surrogate key and the natural key columns used to identify duplicates.
_DIMENSIONS = {
    "served_artists": ("artista_id", ["nome_artista"]),
    "served_albums": ("album_id", ["nome_album", "artista", "ano_lancamento"]),
    "served_entries": ("parada_id", ["entrada_parada"]),
}
_PRIMARY_KEYS = {
    "served_facts": "fact_id",
    **{table: key for table, (key, _) in _DIMENSIONS.items()},
}
_FOREIGN_KEYS = (
    ("served_facts", "served_albums"),
    ("served_facts", "served_entries"),
    ("served_albums", "served_artists"),
)


def repair_tables(served_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the repaired dimensions and facts, `retired_ids` mapped to canonical IDs, and `quarantined_facts`.

    Dimensions are deduplicated, keeping the lowest ID. Albums are linked to artists by name, and missing artists are
    inserted. Facts are remapped to the canonical IDs, and those without a matching album or entry are quarantined.
    """
    spark = served_tables["served_facts"].sparkSession
    mapping_tasks = [
        partial(_build_id_mapping, served_tables[table], *_DIMENSIONS[table])
        for table in _DIMENSIONS
    ]
    id_mappings = dict(zip(_DIMENSIONS, run_concurrently(spark, *mapping_tasks)))
    is_canonical = {
        table: col(_PRIMARY_KEYS[table]) == col("kept_id") for table in id_mappings
    }
    artists, albums, entries = (
        id_mappings[table].filter(is_canonical[table]).drop("kept_id")
        for table in id_mappings
    )
    retired_ids = {
        table: id_mappings[table]
        .filter(~is_canonical[table])
        .select(col(_PRIMARY_KEYS[table]).alias("retired_id"), "kept_id")
        for table in id_mappings
    }

    album_artists = albums.select("album_id", col("artista").alias("nome_artista"))
    artist_update = extend_dimension(
        served_tables["served_artists"],
        album_artists,
        ["nome_artista"],
        "artista_id",
        order="album_id",
    )

    facts = served_tables["served_facts"]
    quarantine_reasons = []
    for table in ("served_albums", "served_entries"):
        key = _PRIMARY_KEYS[table]
        facts = lookup_join(
            facts,
            id_mappings[table].select(key, col("kept_id").alias(f"kept_{key}")),
            [key],
        )
        quarantine_reasons.append(
            when(isnull(key), f"{key} is null").when(
                isnull(f"kept_{key}"), f"{key} leads nowhere"
            )
        )
    facts = write_scratch(
        facts.withColumn("reason", concat_ws("; ", *quarantine_reasons))
    )
    is_valid = col("reason") == ""
    remapped_facts = facts.filter(is_valid).withColumns(
        {key: col(f"kept_{key}") for key in ("album_id", "parada_id")}
    )

    repaired = {
        "served_artists": artists.unionByName(artist_update.added),
        "served_albums": lookup_join(
            albums, artist_update.keys, {"artista": "nome_artista"}
        ),
        "served_entries": entries,
        "served_facts": remapped_facts,
    }
    return {
        **{table: df.select(column_names(table)) for table, df in repaired.items()},
        "retired_ids": union_batches(retired_ids, "table_name"),
        "quarantined_facts": facts.filter(~is_valid).select(
            *column_names("served_facts"), "reason"
        ),
    }


def publish_repair(store: SnapshotStore, tables: dict[str, DataFrame]) -> str:
    """Stage the tables, validate primary and foreign keys, and move them together to a new folder. Return its URI."""
    with store.folder.staging() as staging_dir:
        staging_store = store.under(f"{staging_dir}/set")
        write_tasks = [
            partial(staging_store.write, df, f"{name}.parquet")
            for name, df in tables.items()
        ]
        _validate_keys(dict(zip(tables, run_concurrently(store.spark, *write_tasks))))
        store.finish(f"{staging_dir}/set")
        store.folder.rename(f"{staging_dir}/set", version := store.next_version())
    return store.folder.path(version)


def repair_served_star(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish a repaired copy of the served star schema and return its facts joined to each album's artist."""
    repaired = repair_tables(
        {table: read_table(spark, data_dir, table) for table in _PRIMARY_KEYS}
    )
    output_dir = publish_repair(
        open_store(spark, settings).under("repaired_star"), repaired
    )
    facts, artists, albums, _ = (
        read_table(spark, output_dir, table) for table in _PRIMARY_KEYS
    )
    facts_with_artists = lookup_join(
        facts, lookup_join(albums, artists, ["artista_id"]), ["album_id"]
    )
    return facts_with_artists.select(
        "fact_id", "album_id", "artista_id", "parada_id", "nome_artista", "posicao"
    )


def _build_id_mapping(
    dimension: DataFrame, key: str, members: Sequence[str]
) -> DataFrame:
    """Return each row's surrogate and natural keys with `kept_id`, the lowest ID for that natural key."""
    canonical_ids = get_min_keys(dimension, members, key).withColumnRenamed(
        key, "kept_id"
    )
    return write_scratch(
        lookup_join(dimension.select(key, *members), canonical_ids, members)
    )


def _validate_keys(tables: dict[str, DataFrame]) -> None:
    violations = {
        f"{table} has bad keys": find_primary_key_violations(tables[table], [key])
        for table, key in _PRIMARY_KEYS.items()
    }
    for child, parent in _FOREIGN_KEYS:
        violations[f"{child} has bad links to {parent}"] = tables[child].join(
            tables[parent], _PRIMARY_KEYS[parent], "anti"
        )
    failed_checks = (
        union_batches(
            {message: df.select() for message, df in violations.items()}, "fault"
        )
        .distinct()
        .collect()
    )
    if failed_checks:
        raise BrokenKeys(
            f"The repaired star is not published: {', '.join(sorted(row.fault for row in failed_checks))}."
        )
