"""Estimate an album's release year from the median release years of the charts it appeared on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, percentile

from chartlake.models.holdout import data_split
from chartlake.operators.joins import lookup_join
from chartlake.runtime import materialize, write_scratch
from chartlake.sources.site import YEARS
from chartlake.star import Star

# Prior for each chart's variance, equivalent to two pseudo-observations that each deviate by 20 years.
_PRIOR_ALBUMS = 2
_PRIOR_VARIANCE = 20.0**2
_IQR_IN_STDDEVS = 1.349


def estimate_chart_eras(train_df: DataFrame) -> DataFrame:
    """Return each chart's median release year (`era`) and an inverse-variance `weight`, smoothed with the prior.

    Quartiles make the estimates robust to outliers. They are computed exactly, storing one count per distinct year.
    """
    chart_stats = train_df.groupBy("chart").agg(
        count("*").alias("albums"),
        percentile("release_year", [0.25, 0.5, 0.75]).alias("quartiles"),
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    sum_of_squares = col("albums") * ((q3 - q1) / _IQR_IN_STDDEVS) ** 2
    variance = (sum_of_squares + _PRIOR_ALBUMS * _PRIOR_VARIANCE) / (
        col("albums") + _PRIOR_ALBUMS
    )
    return chart_stats.select(
        "chart", median.alias("era"), (1 / variance).alias("weight")
    )


def estimate_years(star: Star) -> DataFrame:
    """Predict each charted album's release year as the weighted mean `era` of its charts.

    Falls back to the median training year if none of the album's charts appear in the training set.
    """
    album_charts = materialize(
        star.album_charts().select("album_id", "release_year", "chart")
    )
    album_charts = album_charts.withColumn(
        "data_split", data_split("album_id", "release_year")
    )
    train_df = album_charts.filter(col("data_split") == "train")
    year_percentiles = train_df.agg(
        percentile("release_year", [0.0, 0.5, 1.0])
    ).first()[0]
    min_year, median_year, max_year = year_percentiles or (
        YEARS[0],
        YEARS[len(YEARS) // 2],
        YEARS[-1],
    )
    estimate = coalesce(
        F.sum(col("era") * col("weight")) / F.sum("weight"), lit(median_year)
    )
    return (
        lookup_join(
            album_charts, write_scratch(estimate_chart_eras(train_df)), ["chart"]
        )
        .groupBy("album_id", "data_split", "release_year")
        .agg(
            least(greatest(F.round(estimate, 6), lit(min_year)), lit(max_year)).alias(
                "predicted_year"
            )
        )
    )


def impute_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a release year for every charted album, primarily to impute missing or malformed years."""
    return estimate_years(Star.served(spark, data_dir))
