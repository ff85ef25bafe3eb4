"""Storage bucket audits based on object listings. Prefix matching is literal and case-sensitive."""

from collections.abc import Mapping
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from chartlake.functions.naming import (
    BRONZE_PREFIX,
    GOLD_TABLES,
    SILVER_PREFIX,
    gold_prefix,
    extract_source_key,
)
from chartlake.functions.times import epoch_seconds
from chartlake.operators.dedup import keep_first, keep_last
from chartlake.operators.joins import lookup_join
from chartlake.operators.sessions import sessionize
from chartlake.sources.tables import read_table

LAYER_PREFIXES = (BRONZE_PREFIX, SILVER_PREFIX, *map(gold_prefix, GOLD_TABLES))


def get_latest_objects(listing: DataFrame) -> DataFrame:
    """Return the latest object and the distinct key count per bucket and layer. Ties go to the smallest key."""
    group_cols = ["bucket_name", "key_prefix"]
    objects = (
        _filter_layer_objects(listing)
        .groupBy(*group_cols, "object_key")
        .agg(F.max("modified_at").alias("modified_at"))
        .withColumn("age", -epoch_seconds("modified_at"))
    )
    return keep_first(
        objects, group_cols, ["age", "object_key"], snapshots=count("*")
    ).drop("age")


def get_lineage_status(listing: DataFrame) -> DataFrame:
    """Pair bronze and silver objects by source key and classify each pair. A single aggregation avoids a join."""
    key = col("object_key")
    is_bronze = key.startswith(BRONZE_PREFIX)
    is_silver = key.startswith(SILVER_PREFIX)
    pairs = (
        listing.filter(is_bronze | is_silver)
        .groupBy(
            "bucket_name",
            when(is_bronze, key).otherwise(extract_source_key(key)).alias("bronze_key"),
        )
        .agg(
            F.max(when(is_bronze, col("modified_at"))).alias("bronze_at"),
            F.max(when(is_silver, col("modified_at"))).alias("silver_at"),
        )
    )
    state = (
        when(isnull("silver_at"), "unprocessed")
        .when(isnull("bronze_at"), "orphaned")
        .when(col("silver_at") < col("bronze_at"), "stale")
        .otherwise("current")
    )
    return pairs.withColumn("state", state)


def group_gold_publications(listing: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Sessionize each bucket's gold writes into publications, splitting on gaps longer than `gap_seconds`."""
    bits = {table: 1 << index for index, table in enumerate(sorted(GOLD_TABLES))}
    table_bit = _lookup_by_prefix(
        {gold_prefix(table): bit for table, bit in bits.items()}
    )
    objects = listing.select(
        "bucket_name", "object_key", "modified_at", table_bit.alias("tables")
    )
    writes = objects.dropna().distinct().withColumn("writes", lit(1))
    publications = sessionize(
        writes, ["bucket_name"], "modified_at", gap_seconds, writes=F.sum, tables=bit_or
    )
    missing = concat_ws(
        ",",
        *[
            when(col("tables").bitwiseAND(bit) == 0, table)
            for table, bit in bits.items()
        ]
    )
    return publications.withColumns(
        {"missing_tables": missing, "complete": missing == ""}
    ).drop("tables")


def classify_snapshot_retention(
    listing: DataFrame, keep: timedelta = timedelta(days=7)
) -> DataFrame:
    """Classify each snapshot as 'recent', 'unprocessed' (bronze only), 'last_star' or 'expired'.

    'last_star' marks the bucket's latest complete gold publication, which is retained even if incomplete ones follow.
    The retention period is measured from the last write to the bucket's least recently updated layer, not from today.
    An inactive deployment or layer therefore retains its latest snapshots, along with their related snapshots.
    """
    objects = keep_last(
        _filter_layer_objects(listing),
        ["bucket_name", "object_key"],
        ["modified_at", "size_bytes"],
    )
    layers = (
        _filter_layer_objects(listing)
        .groupBy("bucket_name", "key_prefix")
        .agg(F.max("modified_at").alias("newest"))
    )
    cutoffs = layers.groupBy("bucket_name").agg(
        (F.min("newest") - lit(keep)).alias("horizon")
    )
    pending_bronze = get_lineage_status(listing).filter(
        col("state").isin("unprocessed", "stale")
    )
    retention_status = (
        when(col("modified_at") >= col("horizon"), "recent")
        .when(isnotnull("state"), "unprocessed")
        .when(col("in_last_star"), "last_star")
        .otherwise("expired")
    )
    flagged = lookup_join(
        objects,
        pending_bronze,
        {"bucket_name": "bucket_name", "object_key": "bronze_key"},
    )
    flagged = lookup_join(
        flagged, _flag_latest_star_objects(listing), ["bucket_name", "object_key"]
    )
    classified = lookup_join(flagged, cutoffs, ["bucket_name"], "inner").withColumn(
        "verdict", retention_status
    )
    return classified.select(
        "bucket_name", "object_key", "modified_at", "size_bytes", "verdict"
    )


def latest_snapshot_per_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot per bucket and layer, which is the one downstream tasks must read."""
    return get_latest_objects(read_table(spark, data_dir, "bucket_objects"))


def snapshot_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bronze snapshot's silver output is current, stale or missing, and flag orphaned silver."""
    return get_lineage_status(read_table(spark, data_dir, "bucket_objects"))


def gold_set_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gold publications and their missing tables, even when one run's objects have different timestamps."""
    return group_gold_publications(read_table(spark, data_dir, "bucket_objects"))


def snapshot_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which snapshots can be removed from each bucket, since every run adds seven. Nothing is deleted."""
    return classify_snapshot_retention(read_table(spark, data_dir, "bucket_objects"))


def _flag_latest_star_objects(listing: DataFrame) -> DataFrame:
    """Flag the gold objects written in the latest complete publication as `in_last_star`."""
    complete = (
        group_gold_publications(listing)
        .filter("complete")
        .select("bucket_name", "started_at", "ended_at")
    )
    gold = _filter_layer_objects(listing).filter(
        ~col("key_prefix").isin(BRONZE_PREFIX, SILVER_PREFIX)
    )
    writes = lookup_join(
        gold,
        keep_last(complete, ["bucket_name"], ["started_at"]),
        ["bucket_name"],
        "inner",
    )
    in_publication = col("modified_at").between(col("started_at"), col("ended_at"))
    return writes.groupBy("bucket_name", "object_key").agg(
        bool_or(in_publication).alias("in_last_star")
    )


def _filter_layer_objects(listing: DataFrame) -> DataFrame:
    """Filter the listing to objects under a layer prefix, and add that prefix as `key_prefix`."""
    with_prefix = listing.withColumn(
        "key_prefix", _lookup_by_prefix({prefix: prefix for prefix in LAYER_PREFIXES})
    )
    return with_prefix.filter(isnotnull("key_prefix"))


def _lookup_by_prefix(prefix_map: Mapping[str, Any]) -> Column:
    """Return the value for the first prefix that matches the object key, or null if none does."""
    return coalesce(
        *[
            when(col("object_key").startswith(prefix), value)
            for prefix, value in prefix_map.items()
        ]
    )
