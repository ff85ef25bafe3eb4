"""Cluster the spelling variants that split one artist across multiple dimension members."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    explode,
    isnotnull,
    left,
    lit,
    monotonically_increasing_id,
    right,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from chartlake.functions.folding import normalize_name
from chartlake.operators.components import with_component
from chartlake.operators.joins import lookup_join
from chartlake.runtime import materialize
from chartlake.sources.tables import read_table

# Below this length, a one-character difference is more likely to be a different artist than a typo.
MIN_TYPO_LENGTH = 8


def find_single_edit_edges(forms: DataFrame) -> DataFrame:
    """Return `form_id` edges that connect all distinct `form` values at Levenshtein distance 1.

    Each form is expanded into patterns with one wildcard, either substituted for a character or inserted.
    Forms that share a pattern are one edit apart, so each is linked to the group's lowest ID without any
    pairwise comparison. A group contains at most one form per character of the alphabet.
    """
    candidates = _generate_wildcard_candidates(forms.select("form_id", "form"))
    prefix = left("form", "blank")
    suffix = right("form", col("places") - col("blank") - 1)
    # Hash the prefix and suffix to 128 bits so that row size does not depend on name length.
    patterns = candidates.withColumns(
        {"high": xxhash64(prefix, suffix), "low": xxhash64(lit(1), suffix, prefix)}
    )
    min_form_id = F.min("form_id").over(Window.partitionBy("high", "low"))
    return patterns.select("form_id", min_form_id.alias("lowest"))


def cluster_spellings(df: DataFrame) -> DataFrame:
    """Return each distinct `artista` with its cluster's most frequent spelling and number of `spellings`.

    Names are clustered if they have the same normalized form or are transitively linked by single-character edits.
    """
    name_counts = df.filter(isnotnull("artista")).groupBy("artista").count()
    names = materialize(
        name_counts.withColumns(
            {
                "form": normalize_name("artista"),
                "name_id": monotonically_increasing_id(),
            }
        )
    )
    forms = names.groupBy("form").agg(
        F.min("name_id").alias("form_id"),
        F.min(struct(-col("count"), "artista")).alias("most_used"),
        count("*").alias("spellings"),
    )
    edges = find_single_edit_edges(forms.filter(char_length("form") >= MIN_TYPO_LENGTH))
    clustered = materialize(with_component(forms, "form_id", edges))
    clusters = clustered.groupBy("component").agg(
        F.min("most_used")["artista"].alias("standard_name"),
        F.sum("spellings").alias("spellings"),
    )
    canonical_names = lookup_join(
        clustered.select("form", "component"), clusters, ["component"], "inner"
    )
    return lookup_join(names, canonical_names, ["form"], "inner").select(
        "artista", "standard_name", "spellings"
    )


def artist_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every artist spelling in the bronze history to a canonical name."""
    return cluster_spellings(read_table(spark, data_dir, "bronze_rows"))


def _generate_wildcard_candidates(forms: DataFrame) -> DataFrame:
    """Return one row per form and wildcard pattern, with the pattern length (`places`) and wildcard index (`blank`).

    Forms that share a pattern must match on the entire half without the wildcard, so that half is a blocking key.
    Most halves are unique, in which case all wildcard positions in the other half are pruned.
    """
    length = char_length("form")
    midpoint = shiftright("places", 1)
    in_first_half = col("in_front")
    literal_half = when(
        in_first_half, right("form", col("places") - midpoint)
    ).otherwise(left("form", midpoint))
    halves = (
        forms.withColumn("places", explode(array(length, length + 1)))
        .withColumn("in_front", explode(lit([True, False])))
        .withColumn("half", xxhash64("places", in_first_half, literal_half))
    )
    shared_halves = halves.groupBy("half").count().filter(col("count") > 1)
    wildcard_positions = when(in_first_half, sequence(lit(0), midpoint - 1)).otherwise(
        sequence(midpoint, col("places") - 1)
    )
    return lookup_join(halves, shared_halves, ["half"], "semi").withColumn(
        "blank", explode(wildcard_positions)
    )
