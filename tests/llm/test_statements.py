"""Tests that corpus jobs expressible in SQL match their SQL specs. The edge-case rows are synthetic."""

import pytest

from chartlake.llm.jobs import archived_pages, near_duplicates
from chartlake.specs import get_sql_spec
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_prose,
    write_corpus,
)
from tests.support.compare import assert_matches_sql


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    variants = [
        apply_random_edits(generate_prose(seed % 3, 200), seed % 9, seed)
        for seed in range(60)
    ]
    texts = list(
        enumerate([*EDGE_CASE_TEXTS, "é" * 500, "x" * 999] * 2 + variants, start=-3)
    )
    documents = [(doc_id, text, None, None, None) for doc_id, text in texts]
    pages = [(page_id, None, text) for page_id, text in texts]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, pages=pages
    )


@pytest.mark.parametrize("job", [archived_pages, near_duplicates])
def test_job_matches_sql_spec(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), get_sql_spec(job), data_dir)
