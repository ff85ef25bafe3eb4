"""Group performers into connected components based on shared album credits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    transform,
)

from chartlake.functions.text import split_delimited, strip_whitespace
from chartlake.operators.components import with_component
from chartlake.operators.dedup import keep_last
from chartlake.operators.joins import lookup_join
from chartlake.runtime import materialize
from chartlake.sources.tables import read_table

FEATURED_ARTIST_SEPARATOR = " feat. "


def parse_performers(credit: Column | str) -> Column:
    """Split a credit into distinct performers, lead first. '&' and commas are treated as part of a name."""
    names = transform(
        split_delimited(credit, FEATURED_ARTIST_SEPARATOR), strip_whitespace
    )
    return array_distinct(array_remove(names, ""))


def count_partners(members: DataFrame) -> DataFrame:
    """Count each performer's distinct direct `partners`, given rows of `performer`, `credit` and credit `size`.

    Partners in a performer's largest credit are counted from its size alone. Only the smaller credits are
    joined to find additional partners, which avoids exploding a very large credit into all of its pairs.
    """
    largest_credits = keep_last(
        members, ["performer"], ["size", "credit"]
    ).withColumnRenamed("credit", "largest")
    credits = lookup_join(
        members.drop("size"), largest_credits.drop("size"), ["performer"]
    )
    smaller_credits = credits.filter(col("credit") != col("largest"))
    credit_partners = members.select("credit", col("performer").alias("partner"))
    candidate_pairs = lookup_join(
        smaller_credits, credit_partners, ["credit"], "inner"
    ).drop("credit")
    additional_pairs = lookup_join(
        candidate_pairs,
        credit_partners,
        {"largest": "credit", "partner": "partner"},
        "anti",
    )
    additional_counts = additional_pairs.groupBy("performer").agg(
        count_distinct("partner").alias("further")
    )
    partner_count = col("size") - 1 + coalesce("further", lit(0))
    return largest_credits.join(additional_counts, "performer", "left").select(
        "performer", partner_count.alias("partners")
    )


def group_performers(artists: DataFrame) -> DataFrame:
    """Return each performer's partner count and the size and name of their connected component.

    A component is named after the performer whose name sorts first.
    """
    performer_lists = artists.select(
        sort_array(parse_performers("nome_artista")).alias("cast")
    ).distinct()
    credits = performer_lists.select(
        "cast", monotonically_increasing_id().alias("credit")
    )
    members = materialize(
        credits.withColumns({"size": size("cast"), "first": get("cast", 0)}).select(
            "credit", "size", "first", explode("cast").alias("performer")
        )
    )
    # An edge from each performer to the credit's first performer yields the same components as all pairwise edges.
    edges = members.select("first", "performer")
    performers = materialize(
        with_component(count_partners(members.drop("first")), "performer", edges)
    )
    groups = performers.groupBy("component").agg(
        F.min("performer").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(performers, groups, ["component"], "inner").drop("component")


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build collaboration groups from the served artist credits, including solo performers."""
    return group_performers(read_table(spark, data_dir, "served_artists"))
