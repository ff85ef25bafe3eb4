"""Jobs that run each operator over a full table, given a SparkSession and the corpus data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    flatten,
    length,
    lit,
    sha1,
    sha2,
    sort_array,
    struct,
    transform,
)

from chartlake.llm import chat
from chartlake.llm.decontamination import with_benchmark_matches
from chartlake.llm.html_extraction import fit_block_tree
from chartlake.llm.near_dedup import find_near_duplicate_groups
from chartlake.llm.page_layouts import generate_synthetic_pages
from chartlake.llm.pii import pseudonymize
from chartlake.llm.quality_classifier import fit_quality_classifier
from chartlake.llm.quality_rules import fit_quality_rules
from chartlake.llm.settings import load_piece_model, get_pseudonym_key
from chartlake.llm.superminhash import SimilarityConfig
from chartlake.llm.tables import read_table
from chartlake.llm.text_stats import with_text_stats
from chartlake.llm.warc_sink import extract_capture_id, write_warc
from chartlake.llm.warc_source import read_warc
from chartlake.operators.joins import lookup_join
from chartlake.runtime import new_scratch_path, write_scratch

QUALITY_SCORE_THRESHOLD = 0.7


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the isolation forest."""
    stats = _document_stats(spark, data_dir)
    evaluated = fit_quality_rules(stats, read_table(spark, data_dir, "labels")).judge(
        stats
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and summarize each record. Revisits report the referenced response's payload."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(
        pages.withColumnsRenamed({"page_id": "capture_id", "html": "payload"}),
        archive_dir,
        datetime.now(UTC),
    )

    page_id = extract_capture_id("record_id").alias("page_id")
    record_type = col("record_type")
    size = length("payload").cast("bigint").alias("payload_bytes")
    digest = sha1("payload").alias("payload_digest")
    responses = write_scratch(
        read_warc(spark, archive_dir, record_type == "response").select(
            page_id, size, digest, record_type
        )
    )
    revisits = read_warc(spark, archive_dir, record_type == "revisit", payloads=False)
    revisits = revisits.select(
        page_id, record_type, extract_capture_id("refers_to").alias("refers_to")
    )
    resolved_revisits = lookup_join(
        revisits, responses.drop("record_type"), {"refers_to": "page_id"}
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using a block tree trained on synthetic pages."""
    extracted = fit_block_tree(generate_synthetic_pages(spark)).extract(
        read_table(spark, data_dir, "pages")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score every document. A deterministic 25% split is held out for evaluation."""
    stats = _document_stats(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = fit_quality_classifier(stats, labels.filter(~_is_held_out())).score(stats)
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching benchmark items."""
    docs_with_matches = with_benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs_with_matches.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and return the new text with the replaced spans."""
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key()
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("bigint").alias("n_replaced"),
        "pii_spans",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token IDs and decoded text."""
    return (
        load_piece_model()
        .round_trip(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            F.size("ids").cast("bigint").alias("n_tokens"),
            sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and return digests of each conversation's turns and loss text.

    Matching digests before and after formatting verify that the template is lossless. A digest covers a complete
    conversation, so multipart conversations are reassembled first. Single-part conversations skip that step.
    """
    formatted = col("formatted")
    parsed_parts = chat.format_chats(turns).select(
        "conv_id",
        "part",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_loss_text(formatted, col("loss_spans")).alias("trained"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    multipart_flags = turns.groupBy("conv_id").agg(
        (F.min(chat.get_part_index()) < F.max(chat.get_part_index())).alias("several")
    )
    multipart_ids = write_scratch(multipart_flags.filter("several").select("conv_id"))
    sorted_parts = sort_array(collect_list(struct("part", "turns", "trained")))
    reassembled = lookup_join(parsed_parts, multipart_ids, ["conv_id"], "semi").groupBy(
        "conv_id"
    )
    reassembled = reassembled.agg(
        flatten(sorted_parts["turns"]),
        array_join(sorted_parts["trained"], ""),
        F.sum("formatted_chars"),
    )
    conversations = (
        lookup_join(parsed_parts, multipart_ids, ["conv_id"], "anti")
        .drop("part")
        .union(reassembled)
    )

    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a narrow statistics table for both training and scoring, so the text is scanned only once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return write_scratch(with_text_stats(docs).drop("text"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
