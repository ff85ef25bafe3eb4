"""Referential integrity and surrogate key checks for the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from chartlake.audits.layers import compute_title_fanout
from chartlake.operators.joins import lookup_join
from chartlake.operators.reshape import union_batches
from chartlake.plans.gold import album_keys, select_album_members
from chartlake.sources.tables import ALBUM_KEY, read_latest_run, read_table
from chartlake.star import Star


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Find foreign keys that are 'null' or 'missing' from the parent table. Album violations do not cascade to facts."""
    orphans = {
        "fact_album": _find_orphans(star.facts, "fact_id", star.albums, "album_id"),
        "fact_entry": _find_orphans(star.facts, "fact_id", star.entries, "parada_id"),
        "album_artist": _find_orphans(
            star.albums, "album_id", star.artists, "artista_id"
        ),
    }
    violation_type = when(isnull("parent_id"), "null").otherwise("missing")
    return union_batches(orphans, "link").select(
        "link", "child_id", "parent_id", violation_type.alias("problem")
    )


def album_key_map(served: DataFrame, silver: DataFrame) -> DataFrame:
    """Map each served album id to the id that the same album would get in a rebuild from `silver`.

    Uses a left join plus an anti join, because Spark cannot split skewed keys in a full outer join.
    """
    old_keys = select_album_members(served).withColumnRenamed(
        "album_id", "old_album_id"
    )
    new_keys = album_keys(silver).withColumnRenamed("album_id", "new_album_id")
    unmatched = lookup_join(
        new_keys, old_keys.select(*ALBUM_KEY).distinct(), ALBUM_KEY, "anti"
    )
    state = (
        when(isnull("old_album_id"), "new")
        .when(isnull("new_album_id"), "dropped")
        .when(col("old_album_id") == col("new_album_id"), "kept")
        .otherwise("moved")
    )
    pairs = lookup_join(old_keys, new_keys, ALBUM_KEY).unionByName(
        unmatched, allowMissingColumns=True
    )
    return pairs.select("old_album_id", "new_album_id", state.alias("state"))


def star_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows in the served star schema, which has no foreign key constraints and is loaded table by table."""
    return find_foreign_key_violations(Star.served(spark, data_dir))


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that fan out in the fact table because the album join key omits the year."""
    titles = compute_title_fanout(
        read_latest_run(spark, data_dir, "silver_rows")
    ).filter(col("year_count") > 1)
    return titles.withColumn("extra_facts", col("fact_count") - col("silver_count"))


def surrogate_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each served album's surrogate key would change in a rebuild, since ids restart at 1 on every run."""
    return album_key_map(
        read_table(spark, data_dir, "served_albums"),
        read_latest_run(spark, data_dir, "silver_rows"),
    )


def _find_orphans(
    children: DataFrame, child_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    return (
        children.join(parents, parent_key, "anti")
        .select(child_key, parent_key)
        .toDF("child_id", "parent_id")
    )
