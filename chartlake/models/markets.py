"""Segment artists by the regions in which they chart."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    zip_with,
)

from chartlake.operators.dimensions import build_dimension
from chartlake.operators.joins import lookup_join
from chartlake.runtime import materialize
from chartlake.star import Star


def compute_regional_shares(star: Star) -> DataFrame:
    """Return each artist's total `placings` in catalogued charts and a `shares` array with one fraction per region."""
    catalog = star.catalog().select("chart", "chart_id", "region")
    regions = build_dimension(catalog, ["region"], "region_id", order="chart_id")
    chart_regions = lookup_join(catalog, regions, ["region"]).select(
        "chart", "region_id"
    )
    regional_placings = lookup_join(
        star.placings().filter(isnotnull("artista_id")),
        chart_regions,
        ["chart"],
        "inner",
    )
    artists = (
        regional_placings.groupBy("artista_id", "region_id")
        .agg(F.sum("placings").alias("count"))
        .groupBy("artista_id")
        .agg(
            F.sum("count").alias("placings"),
            map_from_entries(collect_list(struct("region_id", "count"))).alias(
                "counts"
            ),
        )
    )
    region_ids = sequence(lit(1).cast("bigint"), lit(regions.count()).cast("bigint"))
    shares = transform(
        region_ids,
        lambda region_id: coalesce(col("counts")[region_id], lit(0)) / col("placings"),
    )
    return artists.select("artista_id", "placings", shares.alias("shares"))


def segment_artists(star: Star, num_segments: int = 8) -> DataFrame:
    """Return each artist's k-means `segment` and `distance` to its centroid, recomputed from the final assignments."""
    artists = materialize(compute_regional_shares(star)).withColumn(
        "features", array_to_vector("shares")
    )
    if artists.isEmpty():
        return artists.select(
            "artista_id",
            "placings",
            lit(0).alias("segment"),
            lit(0.0).alias("distance"),
        )
    model = KMeans(
        k=num_segments, maxIter=12, tol=1e-3, seed=1, predictionCol="segment"
    ).fit(artists)
    assignments = model.transform(artists)
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with("shares", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most `num_segments` centroids.
    with_centroid = assignments.join(broadcast(centroids), "segment")
    return with_centroid.select(
        "artista_id", "placings", "segment", distance.alias("distance")
    )


def cluster_artist_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the served artists into eight segments by the regional distribution of their chart placings."""
    return segment_artists(Star.served(spark, data_dir))
