"""Convert raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise and encode.

Each stage takes the session, the previous stage's output and the directory of the corpus tables. All but the last
return the columns of `documents`. The first stage drops null or empty texts, and the second drops duplicate rows.
Empty input produces empty output, texts are never truncated, and nulls in the other columns are preserved. Extra
columns are also preserved, except for `ids`, `n_tokens`, `round_trip` and `decoded`, which are reserved by the last
stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl, size

from chartlake.llm.cli import main
from chartlake.llm.decontamination import drop_contaminated
from chartlake.llm.learning import prefilter_labelled_rows
from chartlake.llm.near_dedup import drop_near_duplicates
from chartlake.llm.pii import pseudonymize
from chartlake.llm.quality_rules import fit_quality_rules
from chartlake.llm.settings import load_piece_model, get_pseudonym_key
from chartlake.llm.superminhash import SimilarityConfig
from chartlake.llm.tables import read_table
from chartlake.llm.text_stats import with_text_stats
from chartlake.runtime import scratch_space, write_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the isolation forest. Without labels, only the base rules apply."""
    labels = read_table(spark, sf_dir, "labels")
    stats = with_text_stats(
        prefilter_labelled_rows(docs.select("doc_id", "text"), labels)
    )
    return fit_quality_rules(stats, labels).filter(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even with up to 20% of its words edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with length-preserving pseudonyms, so `n_chars` remains valid."""
    return pseudonymize(docs, get_pseudonym_key(), spans=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token `ids`, token count and round-trip check. Null text is treated as empty."""
    round_trip_ok = col("decoded") == nvl("text", lit(""))
    derived_cols = {"n_tokens": size("ids").cast("bigint"), "round_trip": round_trip_ok}
    return load_piece_model().round_trip(docs).withColumns(derived_cols).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order.

    Outputs go to shared storage as Parquet, so losing an executor only reruns tasks. Only the last output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_space(spark) as materialize:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_scratch(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    main({"run": run})
