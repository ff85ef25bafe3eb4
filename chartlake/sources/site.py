"""URLs, table layouts and fetch deduplication rules for the ranking site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, when

from chartlake.operators.dedup import keep_last
from chartlake.runtime import write_scratch
from chartlake.sources.html_tables import TableLayout, parse_records
from chartlake.sources.web import fetch_outcome, is_ok

# Base URL of recorded pages. Live crawls use the URL from the settings.
RECORDED_SITE_URL = "https://rankings.example/music/"
# The chart catalog page and the years that have ranking pages.
CATALOG_PAGE = "charta.htm"
YEARS = range(1950, 2024)

# The site's table CSS classes and mappings from cell class to output field.
ALBUM_LIST_LAYOUT = TableLayout(
    "albumlist",
    {
        "pos": "posicao",
        "aat": "artista",
        "att": "album",
        "ayr": "ano",
        "ach": "entradas_nas_paradas",
    },
)
CHART_LIST_LAYOUT = TableLayout(
    "chartlist",
    {
        "nam": "name",
        "sta": "period_covered",
        "max": "max_pos",
        "ent": "num_entries",
        "reg": "region",
        "typ": "type",
        "des": "description",
    },
    first_table_only=True,
)

PAGE_KEY = ("page_year", "page_no")


def page_url(year: Column, base_url: str = RECORDED_SITE_URL) -> Column:
    """Build the ranking page URL for a year. Years divisible by ten use the decade page instead."""
    page_prefix = when(year % 10 == 0, "da").otherwise("ay")
    return concat(lit(base_url), page_prefix, year.cast("string"), lit(".htm"))


def build_year_manifest(
    spark: SparkSession, base_url: str = RECORDED_SITE_URL, years: range = YEARS
) -> DataFrame:
    """Return the `page_year` and `url` of each year's first page."""
    year = col("id").cast("int")
    years_df = spark.range(years.start, years.stop, numPartitions=1)
    return years_df.select(
        year.alias("page_year"), page_url(year, base_url).alias("url")
    )


def parse_attempts(pages_df: DataFrame) -> DataFrame:
    """Replace each response body with parsed `records` and add `album_rows` and `incomplete_rows` counts.

    Bodies make up most of the input, so they are parsed in the task that reads them to avoid shuffling them.
    Failed attempts have no records, regardless of the response body.
    """
    attempts_df = pages_df.withColumn("html", when(is_ok(), col("html")))
    count_cols = {
        "album_rows": size("records"),
        "incomplete_rows": ALBUM_LIST_LAYOUT.incomplete_records(),
    }
    return parse_records(attempts_df, ALBUM_LIST_LAYOUT).withColumns(count_cols)


def get_final_attempts(attempts_df: DataFrame) -> DataFrame:
    """Return the latest attempt per run and page, regardless of outcome, with a `retried` flag."""
    # Also order by `run_ts` so requests with no response, whose `fetch_id` is null, are not skipped.
    order_cols = ["fetch_id", "run_ts"]
    retried = F.min("fetch_id") < F.max("fetch_id")
    return keep_last(attempts_df, ["run_ts", *PAGE_KEY], order_cols, retried=retried)


def page_state() -> Column:
    """Classify a parsed attempt as 'empty', 'incomplete' or 'sound', or return its `fetch_outcome` if not 'ok'."""
    return (
        when(fetch_outcome() != "ok", fetch_outcome())
        .when(col("album_rows") == 0, "empty")
        .when(col("incomplete_rows") > 0, "incomplete")
        .otherwise("sound")
    )


def parse_successful_fetches(
    pages_df: DataFrame, layout: TableLayout, *columns: str
) -> DataFrame:
    """Parse and deduplicate successful fetches, returning `fetch_id`, `columns` and `records`.

    Parsing runs first so the shuffle contains records rather than raw HTML.
    """
    fetches_df = pages_df.filter(is_ok()).select("fetch_id", *columns, "html")
    return parse_records(fetches_df, layout).dropDuplicates(["fetch_id"])


def deduplicate_successful_fetches(pages_df: DataFrame) -> DataFrame:
    """Return `fetch_id` and `html` once per successful fetch, for parsers whose output is as large as their input.

    Duplicates are detected from the IDs alone to avoid shuffling the bodies of non-duplicate fetches.
    """
    fetches_df = pages_df.filter(is_ok()).select("fetch_id", "html")
    dup_ids_df = write_scratch(
        fetches_df.groupBy("fetch_id")
        .count()
        .filter(col("count") > 1)
        .select("fetch_id")
    )
    duplicates_df = fetches_df.join(dup_ids_df, "fetch_id", "semi")
    return fetches_df.join(dup_ids_df, "fetch_id", "anti").union(
        duplicates_df.dropDuplicates(["fetch_id"])
    )
