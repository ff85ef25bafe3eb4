"""Detect near-duplicate titles that exact deduplication misses."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit, lower, regexp_extract_all

from chartlake.operators.similar_sets import find_similar_pairs
from chartlake.sources.tables import read_latest_run


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams (three consecutive code points) of the lowercased text."""
    return array_distinct(regexp_extract_all(lower(text), lit("(?s)(?=(...))."), 1))


def find_similar_titles(
    bronze: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return all pairs of titles by the same artist whose trigram Jaccard similarity is at least `threshold`."""
    titles = bronze.select("artista", col("album").alias("title")).dropna().distinct()
    return find_similar_pairs(
        titles.withColumn("trigrams", trigrams("title")),
        "artista",
        "title",
        "trigrams",
        threshold,
    )


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of near-duplicate titles by the same artist in the latest bronze run."""
    return find_similar_titles(read_latest_run(spark, data_dir, "bronze_rows"))
