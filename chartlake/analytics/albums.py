"""Album-level datasets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, row_number, size

from chartlake.functions.entries import extract_peaks
from chartlake.functions.text import parse_ascii_int
from chartlake.operators.histograms import spearman
from chartlake.sources.tables import read_latest_run
from chartlake.star import Star


def most_charted_albums(star: Star, top_n: int = 10) -> DataFrame:
    """Return the top albums by chart count per release year. Each task applies the limit before the shuffle."""
    albums = (
        star.album_charts()
        .filter(isnotnull("release_year"))
        .groupBy("album_id", "release_year")
        .agg(count("*").alias("charts"), F.min("best_peak").alias("best_peak"))
    )
    rank = row_number().over(
        Window.partitionBy("release_year").orderBy(
            desc("charts"), "best_peak", "album_id"
        )
    )
    return (
        albums.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(star.albums, "album_id")
        .select(
            "release_year",
            "place",
            "album_id",
            "nome_album",
            "artista",
            "charts",
            "best_peak",
        )
    )


def compute_rank_entry_correlation(bronze: DataFrame) -> DataFrame:
    """Compute the Spearman correlation between album position and chart entry count for each page year."""
    entry_count = size(extract_peaks("entradas_nas_paradas"))
    ranked = bronze.select(
        "page_year",
        parse_ascii_int("posicao").alias("page_rank"),
        entry_count.alias("entries"),
    )
    correlations = spearman(
        ranked.filter(isnotnull("page_rank")), ["page_year"], "page_rank", "entries"
    )
    return correlations.select(
        "page_year",
        col("rows").alias("albums"),
        F.round("spearman", 6).alias("spearman"),
    )


def star_album_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized view of each album's chart entries, with its artist and rank."""
    entries = Star.served(spark, data_dir).album_entries()
    return entries.select(
        "fact_id",
        "nome_artista",
        "nome_album",
        "ano_lancamento",
        "entrada_parada",
        "posicao",
    )


def top_albums_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten albums that appear on the most charts for each release year."""
    return most_charted_albums(Star.served(spark, data_dir))


def rank_entry_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the site's ranking with the number of chart entries in the latest bronze run."""
    return compute_rank_entry_correlation(
        read_latest_run(spark, data_dir, "bronze_rows")
    )
