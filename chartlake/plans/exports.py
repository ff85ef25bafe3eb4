"""Export the layers' scraped text as numeric columns, wide tables or parsed entries for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    posexplode,
    when,
)

from chartlake.functions.entries import (
    chart_of,
    month_of,
    peak_of,
    weeks_of,
    split_entries,
    year_of,
)
from chartlake.functions.text import parse_ascii_int, parse_four_digit_year
from chartlake.lake import open_store
from chartlake.operators.dimensions import get_min_keys
from chartlake.operators.joins import lookup_join
from chartlake.operators.reshape import split_to_columns, unpivot_slots
from chartlake.runtime import run_concurrently
from chartlake.settings import Settings
from chartlake.sources.tables import ALBUM_KEY, read_latest_run, read_table


def with_numeric_columns(bronze: DataFrame) -> DataFrame:
    """Add `page_rank`, `release_year` and a `problem` column that flags parse failures without correcting them."""
    typed = bronze.withColumns(
        {
            "page_rank": parse_ascii_int("posicao"),
            "release_year": parse_four_digit_year("ano"),
        }
    )
    invalid_rank = isnull("page_rank")
    invalid_year = isnull("release_year")
    return typed.withColumn(
        "problem",
        when(invalid_rank & invalid_year, "both")
        .when(invalid_rank, "rank")
        .when(invalid_year, "year"),
    )


def profile_slots(wide_entries: DataFrame) -> DataFrame:
    """Profile each column of a wide entry table: filled and padded row counts, distinct tokens and first token."""
    cells = unpivot_slots(wide_entries, ["row_id"], "token")
    token_counts = cells.groupBy("slot", "token").agg(
        count("*").alias("rows"), F.min("row_id").alias("row_id")
    )
    return token_counts.groupBy("slot").agg(
        F.sum("rows").alias("filled_rows"),
        (wide_entries.count() - F.sum("rows")).alias("padded_rows"),
        count("*").alias("distinct_tokens"),
        min_by("token", "row_id").alias("first_token"),
    )


def parse_entries(silver: DataFrame, charts: DataFrame) -> DataFrame:
    """Return each distinct token with its count (`uses`), parsed fields and chart ID.

    Tokens are aggregated first, so each is parsed only once.
    """
    token_col = "entrada_parada"
    token_counts = silver.groupBy(token_col).agg(count("*").alias("uses"))
    parsed = token_counts.withColumns(
        {
            "chart": chart_of(token_col),
            "peak": peak_of(token_col),
            "weeks": weeks_of(token_col),
        }
    )
    named_charts = charts.filter(col("chart_name").isNotNull())
    return lookup_join(
        parsed,
        get_min_keys(named_charts, ["chart_name"], "chart_id"),
        {"chart": "chart_name"},
    )


def build_typed_entries(bronze: DataFrame) -> DataFrame:
    """Explode each list into one row per complete entry, with parsed fields and a 1-based `entry_no`. No shuffle."""
    exploded_entries = posexplode(split_entries("entradas_nas_paradas")).alias(
        "entry_no", "entry"
    )
    entries = bronze.select(
        "row_id", "run_ts", *ALBUM_KEY, exploded_entries
    ).withColumn("entry_no", col("entry_no") + 1)
    parsers = {
        "chart": chart_of,
        "peak": peak_of,
        "weeks": weeks_of,
        "chart_year": year_of,
        "chart_month": month_of,
    }
    parsed_columns = [parse("entry").alias(name) for name, parse in parsers.items()]
    return entries.select(
        "row_id", "entry_no", "run_ts", *ALBUM_KEY, "entry", *parsed_columns
    )


def typed_album_rows(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Export the latest bronze run with numeric ranks and years, and quarantine rows that fail to parse.

    Return the union of the stored export and quarantine tables.
    """
    store = open_store(spark, settings)
    rows = with_numeric_columns(read_latest_run(spark, data_dir, "bronze_rows"))
    columns = ["row_id", "artista", "album", "page_rank", "release_year"]
    exported, quarantined = run_concurrently(
        spark,
        lambda: store.under("exports").write(
            rows.filter(isnull("problem")).select(columns), "typed_albums.parquet"
        ),
        lambda: store.under("quarantine").write(
            rows.filter(isnotnull("problem")), "typed_albums.parquet"
        ),
    )
    return exported.unionByName(
        quarantined.select(*columns, "problem"), allowMissingColumns=True
    )


def entries_wide_table(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Export the latest run's entry lists with one column per list position. Return a profile of each column."""
    entry_lists = read_latest_run(spark, data_dir, "bronze_rows").select(
        "row_id", "entradas_nas_paradas"
    )
    export_store = open_store(spark, settings).under("exports")
    return profile_slots(
        export_store.write(
            split_to_columns(entry_lists, "entradas_nas_paradas"),
            "entries_wide.parquet",
        )
    )


def parse_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw entry tokens into chart, peak and weeks, adding the catalogue's chart ID where one matches."""
    return parse_entries(
        read_table(spark, data_dir, "silver_rows"),
        read_table(spark, data_dir, "served_charts"),
    )


def whole_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze run's entries with dates intact. Silver splits them at the comma in '(May, 1953)'."""
    return build_typed_entries(read_table(spark, data_dir, "bronze_rows"))
