"""Test the physical plan properties that jobs need to scale on a large cluster.

The `executed_plans` fixture already rejects cross joins and unpartitioned windows in every job test.
"""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, udf, when, xxhash64

from chartlake.audits.crawls import crawl_refetch_plan, html_table_cells
from chartlake.operators.dedup import get_first_occurrences
from chartlake.plans import exports, gold, silver, steps
from chartlake.sources.layers import read_silver
from chartlake.sources.tables import read_latest_run, read_table
from tests.support.plans import PLAN_ANTIPATTERNS, find_antipatterns, get_physical_plan


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def test_detects_plan_antipatterns(spark):
    pairs_df = spark.range(9).crossJoin(spark.range(9).toDF("other"))
    numbered_df = pairs_df.select(
        udf(str, useArrow=False)("id"), expr("row_number() OVER (ORDER BY other)")
    )
    assert find_antipatterns(get_physical_plan(numbered_df)) == list(PLAN_ANTIPATTERNS)


def test_silver_and_fact_table_use_no_python_udfs(
    spark, odd_dir, store, executed_plans
):
    keys = silver.write_silver(
        store, read_latest_run(spark, odd_dir, "bronze_rows"), ["source"]
    )
    assert not any("Join" in plan for plan in executed_plans)
    gold.build_fact_table(read_silver(store, keys))
    assert executed_plans and not any(
        re.search("Python|InArrow|InPandas", plan) for plan in executed_plans
    )


@pytest.mark.parametrize(
    "job", [silver.explode_chart_entries, exports.whole_chart_entries]
)
def test_exploding_chart_entries_does_not_shuffle(spark, odd_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, odd_dir))


def test_unpivoting_entries_does_not_broadcast(spark, odd_dir):
    assert "Broadcast" not in get_physical_plan(
        steps.entries_from_columns(spark, odd_dir)
    )


def test_scan_pushes_down_run_filter_and_prunes_columns(spark, odd_dir):
    plan = get_physical_plan(
        get_first_occurrences(
            read_latest_run(spark, odd_dir, "silver_rows"), ["artista"]
        )
    )
    assert re.search(r"PushedFilters: \[.*EqualTo\(run_ts", plan)
    assert (
        "ReadSchema: struct<row_id:bigint,run_ts:timestamp_ntz,artista:string>" in plan
    )


def test_read_latest_run_prunes_partitions(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "silver_rows").write.parquet(
        str(tmp_path / "silver_rows.parquet"), partitionBy="run_ts"
    )
    latest_df = read_latest_run(spark, str(tmp_path), "silver_rows")
    assert re.search(r"PartitionFilters: \[.*run_ts", get_physical_plan(latest_df))
    assert (
        latest_df.count() == read_latest_run(spark, odd_dir, "silver_rows").count() > 0
    )


def test_refetch_plan_scans_html_of_latest_crawl_only(spark, odd_dir):
    scans = [
        line
        for line in get_physical_plan(crawl_refetch_plan(spark, odd_dir)).splitlines()
        if "html:string" in line
    ]
    assert len(scans) == 1 and "EqualTo(run_ts" in scans[0]


@pytest.mark.parametrize("job", [html_table_cells, steps.extract_album_rows])
def test_pages_without_duplicates_are_not_shuffled_before_parsing(spark, odd_dir, job):
    _, parser_input_plan = get_physical_plan(job(spark, odd_dir)).split("MapInArrow")
    path_to_first_scan, _, scan = parser_input_plan.partition("FileScan")
    assert (
        "Exchange" not in path_to_first_scan and "html:string" in scan.splitlines()[0]
    )


def test_silver_shuffles_once_after_explode(spark, odd_dir, store, executed_plans):
    silver.write_silver(
        store, read_latest_run(spark, odd_dir, "bronze_rows"), ["source"]
    )
    assert executed_plans[-1].split("Generate")[0].count("Exchange") == 1


@pytest.mark.parametrize(
    ("link", "dimension", "key"),
    [
        (gold.link_albums, ["artista", "album"], "album_id"),
        (gold.link_entries, ["entrada_parada"], "parada_id"),
        (gold.link_artists, ["nome_artista"], "artista_id"),
    ],
)
def test_skew_join_splits_hot_key_without_session_tuning(
    spark, configure, link, dimension, key
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            # The remaining settings only scale sizes down to fit the test data.
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    skewed_key = when(col("row_id") % 3 == 0, "Hot").otherwise(
        (col("row_id") % 5000).cast("string")
    )
    df = spark.range(300_000, numPartitions=8).toDF("row_id")
    dim_df = get_first_occurrences(
        df.withColumns(dict.fromkeys(dimension, skewed_key)), dimension
    ).withColumnRenamed("row_id", key)
    df = df.withColumns(dict.fromkeys(silver.ENTRY_KEY, skewed_key))
    joined_df = link(
        df.withColumnRenamed("row_id", "album_id") if key == "artista_id" else df,
        dim_df,
    )
    totals_df = joined_df.agg(count(key), F.max(xxhash64(*joined_df.columns)))
    assert totals_df.collect()[0][0] == 300_000
    assert "skew=true" in get_physical_plan(totals_df)
