"""Data quality checks and control totals for the bronze and silver layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    char_length,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from chartlake.functions.text import list_tokens
from chartlake.operators.constraints import (
    find_length_violations,
    find_primary_key_violations,
)
from chartlake.operators.reshape import union_batches
from chartlake.plans import bronze, silver
from chartlake.plans.catalog import Catalog
from chartlake.serving.tables import TEXT_LIMIT
from chartlake.sources.site import CHART_LIST_LAYOUT
from chartlake.sources.tables import ALBUM_KEY, read_table, build_run_calendar


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute exact counts, maximum length and most frequent value per text column and run, in a single scan."""
    value_counts = (
        df.unpivot("run_ts", columns, "column_name", "value")
        .groupBy("run_ts", "column_name", "value")
        .count()
    )
    value, count = col("value"), col("count")
    return value_counts.groupBy("run_ts", "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(char_length(value)).alias("max_chars"),
        F.min(when(value.isNotNull(), struct(-count, value)))["value"].alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
    )


def compute_control_totals(bronze_df: DataFrame) -> DataFrame:
    """Compute the expected row count of each downstream table per bronze run, without building the tables."""
    bronze_counts = bronze_df.groupBy("run_ts").agg(
        F.count("*").alias("bronze_count"),
        count_if(isnull("entradas_nas_paradas")).alias("null_lists"),
        F.sum(array_size(list_tokens("entradas_nas_paradas"))).alias("token_count"),
    )
    tokens = silver.explode_entry_tokens(bronze_df)
    title_fanout = compute_title_fanout(
        tokens.select("run_ts", *silver.ENTRY_KEY).distinct(), "run_ts"
    )
    album_counts = title_fanout.groupBy("run_ts").agg(
        F.sum("silver_count").alias("silver_count"),
        count_distinct(struct("artista")).alias("artist_count"),
        F.sum("year_count").alias("album_count"),
        F.sum("fact_count").alias("fact_count"),
    )
    entry_counts = tokens.groupBy("run_ts").agg(
        count_distinct("entrada_parada").alias("entry_count")
    )
    totals = (
        bronze_counts.join(album_counts, "run_ts", "left")
        .join(entry_counts, "run_ts", "left")
        .fillna(0)
    )
    return totals.select(
        *bronze_counts.columns,
        "silver_count",
        "artist_count",
        "album_count",
        "entry_count",
        "fact_count"
    )


def detect_volume_drift(df: DataFrame, tolerance_percent: int = 10) -> DataFrame:
    """Compare each page year's row count with the previous run and classify the change.

    `drift` is 'vanished' or 'appeared', 'shrunk' or 'grown' if the change exceeds the tolerance, or else 'steady'.
    """
    calendar = build_run_calendar(df)
    counts = df.groupBy("run_ts", "page_year").count().join(calendar, "run_ts")
    # Each count serves as the current value for its own run and as the baseline for the next run.
    exploded = counts.withColumn(
        "compared", explode(array(when(col("run_no") > 0, col("run_ts")), "next_run"))
    )
    is_current = col("compared") == col("run_ts")
    comparisons = (
        exploded.filter(isnotnull("compared"))
        .groupBy("compared", "page_year")
        .agg(
            F.sum(when(is_current, 0).otherwise(col("count"))).alias("previous_rows"),
            F.sum(when(is_current, col("count")).otherwise(0)).alias("current_rows"),
        )
    )
    previous = col("previous_rows")
    current = col("current_rows")
    drift = (
        when(current == 0, "vanished")
        .when(previous == 0, "appeared")
        .when(100 * current < (100 - tolerance_percent) * previous, "shrunk")
        .when(100 * current > (100 + tolerance_percent) * previous, "grown")
        .otherwise("steady")
    )
    return comparisons.withColumnRenamed("compared", "run_ts").withColumn(
        "drift", drift
    )


def compute_title_fanout(silver_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the distinct years and silver rows per artist and title. Their product is the number of fact rows."""
    counts_by_year = silver_df.groupBy(*group_cols, *ALBUM_KEY).count()
    return counts_by_year.groupBy(*group_cols, "artista", "album").agg(
        F.count("*").alias("year_count"),
        F.sum("count").alias("silver_count"),
        (F.count("*") * F.sum("count")).alias("fact_count"),
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys that are duplicated within a silver run or contain a null. A valid table returns no rows."""
    silver_df = read_table(spark, data_dir, "silver_rows")
    return find_primary_key_violations(
        silver_df, ["run_ts", *silver.ENTRY_KEY], first_row_id=F.min("row_id")
    )


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze, silver and catalogue values that exceed the length limit of their serving column."""
    charts = Catalog.newest(read_table(spark, data_dir, "catalog_pages")).charts()
    checks = {
        "bronze": (read_table(spark, data_dir, "bronze_rows"), ["posicao", *ALBUM_KEY]),
        "silver": (read_table(spark, data_dir, "silver_rows"), silver.TEXTS),
        "catalog": (
            charts.withColumnRenamed("chart_id", "row_id"),
            CHART_LIST_LAYOUT.fields,
        ),
    }
    violations = {
        layer: find_length_violations(df, "row_id", columns, TEXT_LIMIT)
        for layer, (df, columns) in checks.items()
    }
    return union_batches(violations, "layer").select(
        "layer", "row_id", "column_name", "chars"
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scraped column per run, to detect source changes before they reach silver."""
    return profile_columns(
        read_table(spark, data_dir, "bronze_rows"), list(bronze.TEXTS)
    )


def bronze_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count changes per page year between runs. This reveals skipped pages, which do not fail a run."""
    return detect_volume_drift(read_table(spark, data_dir, "bronze_rows"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per bronze run: expected row counts for silver, each dimension and the fact table."""
    return compute_control_totals(read_table(spark, data_dir, "bronze_rows"))
