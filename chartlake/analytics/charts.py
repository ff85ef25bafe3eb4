"""Chart-level datasets. Charts are keyed by their exact name as it appears in the entries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    grouping_id,
    isnotnull,
    lag,
    lead,
    lit,
    replace,
    sequence,
    when,
)

from chartlake.functions.text import parse_ascii_int, decade_of
from chartlake.operators.histograms import with_cumulative
from chartlake.operators.joins import lookup_join
from chartlake.runtime import materialize
from chartlake.star import Star


def compute_chart_coverage(star: Star) -> DataFrame:
    """Compare declared and collected entry counts for every chart in the catalogue or the placings."""
    catalog = star.catalog().select(
        "chart",
        "chart_id",
        parse_ascii_int(replace("num_entries", lit(",")))
        .cast("bigint")
        .alias("declared_entries"),
        parse_ascii_int("max_pos").alias("max_pos"),
    )
    collected = (
        lookup_join(star.placings(), catalog.select("chart", "max_pos"), ["chart"])
        .groupBy("chart")
        .agg(
            F.sum("placings").alias("placings"),
            count_distinct("album_id").alias("albums"),
            F.sum(when(col("peak") > col("max_pos"), col("placings"))).alias(
                "beyond_max"
            ),
        )
    )
    charts = catalog.join(collected, "chart", "full").fillna(
        0, ["placings", "albums", "beyond_max"]
    )
    return charts.withColumn(
        "beyond_max", when(isnotnull("max_pos"), col("beyond_max"))
    ).drop("max_pos")


def build_success_cube(star: Star) -> DataFrame:
    """Aggregate placings by region and decade with all subtotals. `grain` distinguishes subtotals from null values.

    Each album has one artist, so exact distinct counts can be rolled up from albums to artists to totals.
    This avoids expanding every row once per distinct aggregate.
    """
    placings = lookup_join(
        star.placings(),
        star.catalog().select("chart", col("region").alias("chart_region")),
        ["chart"],
    )
    grouping_sets = [["chart_region", "decade"], ["chart_region"], ["decade"], []]
    album_key = ["artista_id", "album_id"]
    grain = get(
        lit(["region_decade", "region", "decade", "total"]), grouping_id().cast("int")
    )
    albums = (
        placings.withColumn("decade", decade_of("release_year"))
        .groupingSets(
            [[*album_key, *group_cols] for group_cols in grouping_sets],
            *album_key,
            *grouping_sets[0]
        )
        .agg(
            grain.alias("grain"),
            F.sum("placings").alias("placings"),
            F.sum(col("peak") * col("placings")).alias("peaks"),
        )
    )
    return albums.groupBy("grain", *grouping_sets[0]).agg(
        F.sum("placings").alias("placings"),
        count("*").alias("albums"),
        count_distinct("artista_id").alias("artists"),
        (F.sum("peaks") / F.sum("placings")).alias("mean_peak"),
    )


def count_albums_by_year(star: Star) -> DataFrame:
    """Count albums per chart and release year, filling gaps with zero. Windows run over years, not albums."""
    dated_albums = star.album_charts().filter(isnotnull("release_year"))
    counts = dated_albums.groupBy(
        "chart", col("release_year").alias("counted_year")
    ).count()
    fill_until = (
        lead("counted_year").over(Window.partitionBy("chart").orderBy("counted_year"))
        - 1
    )
    yearly_counts = (
        counts.withColumn("until", coalesce(fill_until, "counted_year"))
        .withColumn("release_year", explode(sequence("counted_year", "until")))
        .withColumn(
            "albums",
            when(col("release_year") == col("counted_year"), col("count")).otherwise(0),
        )
    )
    chart_window = Window.partitionBy("chart").orderBy("release_year")
    return yearly_counts.select(
        "chart",
        "release_year",
        "albums",
        (col("albums") - lag("albums").over(chart_window)).alias("yearly_change"),
        avg("albums").over(chart_window.rowsBetween(-4, 0)).alias("mean_5y"),
    )


def rank_artists_by_number_ones(star: Star, max_rank: int = 3) -> DataFrame:
    """Return the artists with the most number-one albums in each chart, including ties.

    Ranks are computed from a histogram of per-artist counts, so the window stays small even if all artists tie.
    """
    number_ones = (
        star.placings().filter(col("peak") == 1).groupBy("chart", "artista_id")
    )
    counts = materialize(
        number_ones.agg(count("*").alias("number_ones")).join(
            star.artists, "artista_id"
        )
    )
    histogram = with_cumulative(
        counts.groupBy("chart", "number_ones").count(),
        ["chart"],
        "number_ones",
        "count",
    )
    chart_total = F.sum(col("number_ones") * col("count")).over(
        Window.partitionBy("chart")
    )
    rank_lookup = histogram.select(
        "chart",
        "number_ones",
        (col("total") - col("below") - col("count") + 1).alias("artist_rank"),
        (col("number_ones") / chart_total).alias("chart_share"),
    )
    top_artists = lookup_join(
        counts,
        rank_lookup.filter(col("artist_rank") <= max_rank),
        ["chart", "number_ones"],
        "inner",
    )
    rank = col("artist_rank").cast("int")
    return top_artists.select(
        "chart", "artista_id", "nome_artista", "number_ones", rank, "chart_share"
    )


def chart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue with collected entries to find unused charts, unknown charts and out-of-range peaks."""
    return compute_chart_coverage(Star.served(spark, data_dir))


def region_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chart performance by region and release decade, with all subtotals for drill-down."""
    return build_success_cube(Star.served(spark, data_dir))


def chart_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each chart's albums per release year, with year-over-year change and a five-year moving average."""
    return count_albums_by_year(Star.served(spark, data_dir))


def chart_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three artists by number-one albums in each chart, including ties."""
    return rank_artists_by_number_ones(Star.served(spark, data_dir))
