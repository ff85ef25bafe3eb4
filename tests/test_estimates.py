"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter

from pyspark.sql.functions import col, lit, when

from chartlake.audits.estimates import (
    approx_dimension_sizes,
    approx_frequent_values,
    find_frequent_values,
)
from tests.support.compare import load, collect_rows


def test_dimension_sizes_are_within_error_bounds(spark, data_dir):
    silver_rows = load(data_dir, "silver_rows")
    sizes = collect_rows(approx_dimension_sizes(spark, data_dir))
    assert Counter(run_ts for run_ts, *_ in sizes) == Counter(
        {None, *(row.run_ts for row in silver_rows)}
    )
    for run_ts, row_count, *estimates in sizes:
        group_rows = [row for row in silver_rows if run_ts in (None, row.run_ts)]
        dimension_keys = [
            (row.artista, (row.artista, row.album, row.ano), row.entrada_parada)
            for row in group_rows
        ]
        assert row_count == len(dimension_keys)
        for estimate, distinct_keys in zip(estimates, map(set, zip(*dimension_keys))):
            assert abs(estimate - len(distinct_keys)) <= max(
                2, 0.05 * len(distinct_keys)
            )


def test_frequent_value_counts_are_within_error_bounds(spark, data_dir):
    silver_rows = load(data_dir, "silver_rows")
    exact_counts = Counter(
        (column, vars(row)[column])
        for row in silver_rows
        for column in ("artista", "album", "entrada_parada")
    )
    estimates = {
        (column, value): count
        for column, value, count in collect_rows(
            approx_frequent_values(spark, data_dir)
        )
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= len(silver_rows) / 500 and key[1] is not None
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            key[1] is not None
            and abs(estimate - exact_counts[key])
            <= len(silver_rows) / 1000
            <= exact_counts[key]
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    word_col = (
        when(id_col % 500 == 0, "frequent")
        .when(id_col % 1250 == 1, "rare")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(600_000, numPartitions=4).withColumns(
        {"word": word_col, "nothing": lit(None).cast("string")}
    )
    [(column, value, estimate)] = collect_rows(
        find_frequent_values(df, ["word", "nothing"])
    )
    assert (column, value) == ("word", "frequent") and abs(estimate - 1200) <= 600
