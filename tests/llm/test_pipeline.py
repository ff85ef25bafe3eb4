"""End-to-end pipeline tests on a corpus with one test case per stage. All PII is synthetic."""

import pytest

import corpus_pipeline
from chartlake.cli import jobs_in
from chartlake.llm import cli, jobs
from chartlake.llm.tables import read_table
from chartlake.runtime import write_scratch
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)


def test_pipeline_drops_or_modifies_only_expected_documents(spark, tmp_path):
    clean_texts = [generate_prose(seed, 200) for seed in range(60)]
    benchmark_text = generate_prose(99, 30)
    texts_to_drop = [
        clean_texts[0],
        apply_random_edits(clean_texts[1], 2, 0),
        f"{generate_prose(70, 100)} {apply_random_edits(benchmark_text, 2, 0)}",
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *clean_texts,
        f"{generate_prose(71, 100)} ana@mail.example",
        *[generate_low_quality_text(seed, 200) for seed in range(100, 112)],
        *texts_to_drop,
    ]
    docs = [
        (doc_id, text, "en", None, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id <= 60), 0) for doc_id in range(0, 73, 2)]
    data_dir = write_corpus(
        tmp_path,
        documents=[*docs, docs[5]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    *unchanged, pii_row = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert [row[:5] for row in unchanged] == docs[:60]
    assert (
        pii_row.doc_id == 60
        and "ana@mail" not in pii_row.text
        and len(pii_row.text) == pii_row.n_chars
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 100
        for row in [*unchanged, pii_row]
    )


@pytest.mark.parametrize(
    ("stage", "rows"),
    [
        ("quality_rules", 2),
        ("near_dedup", 16),
        ("decontamination", 32),
        ("pii", 32),
        ("sentencepiece", 32),
    ],
)
def test_stage_handles_edge_cases_and_extra_columns_in_isolation(
    spark, tmp_path, stage, rows
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]
    docs = [
        *((doc_id, text, None, None, None) for doc_id, text in enumerate(texts)),
        (None,) * 5,
    ] * 2
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=[(None, None, None)], benchmark=[(None, None)]
    )
    input_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "kept id matches pii_spans row ids"
    )
    output_df = write_scratch(
        dict(corpus_pipeline.STAGES)[stage](spark, input_df, data_dir)
    )
    assert output_df.count() == rows
    assert output_df.dtypes == input_df.dtypes or stage == "sentencepiece"


@pytest.mark.parametrize(
    "job",
    [
        *(
            jobs.quality_verdicts,
            jobs.archived_pages,
            jobs.near_duplicates,
            jobs.page_texts,
            jobs.quality_scores,
        ),
        *(
            jobs.benchmark_leaks,
            jobs.pseudonymized_documents,
            jobs.token_digests,
            corpus_pipeline.run,
        ),
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_job_runs_from_cli(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = write_corpus(tmp_path, documents=[(1, "Hello", None, None, 5)])
    output = str(tmp_path / "result")
    cli.main(jobs_in(jobs), ["token_digests", data_dir, "--output", output])
    assert spark.read.parquet(output).first().n_tokens == 2
