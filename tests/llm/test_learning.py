"""Tests for prefiltering labelled training rows."""

import pytest

from chartlake.llm.learning import prefilter_labelled_rows
from chartlake.runtime import create_small_table
from tests.support.plans import get_physical_plan


@pytest.mark.parametrize(("slots", "most"), [(2**20, 105), (16, 1000)])
def test_prefilter_keeps_each_labelled_row_once_without_shuffle(
    spark, like_a_cluster, slots, most
):
    labelled_ids = range(0, 1000, 10)
    labels = create_small_table(
        spark,
        [(doc_id,) for doc_id in [*labelled_ids, *labelled_ids, None]],
        "doc_id int",
    )
    filtered = prefilter_labelled_rows(
        spark.range(1000).toDF("doc_id"), labels, slots=slots
    )
    assert "Exchange" not in get_physical_plan(filtered).partition("Range")[0]
    doc_ids = [row.doc_id for row in filtered.collect()]
    assert (
        set(labelled_ids) <= set(doc_ids) and len(set(doc_ids)) == len(doc_ids) <= most
    )
