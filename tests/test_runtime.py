"""Test checkpoint directory selection and the handling of task and job failures."""

from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartlake.plans import gold
from chartlake.runtime import CHECKPOINT_DIR_KEY, get_shared_folder, run_concurrently
from chartlake.sources.tables import read_latest_run
from chartlake.specs import get_sql_spec
from tests.support.compare import assert_matches_sql, assert_same_rows


def mock_cluster_session(
    conf: dict[str, str], checkpoint_dir: str | None = None
) -> Mock:
    """Return a mock SparkSession with a non-local (YARN) master."""
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = checkpoint_dir
    return session


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    session = mock_cluster_session({})
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("current_folder", [None, "file:/elsewhere/1"])
def test_uses_configured_checkpoint_dir(current_folder):
    session = mock_cluster_session(
        {CHECKPOINT_DIR_KEY: "hdfs:///scratch"}, current_folder
    )
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_reuses_existing_checkpoint_dir():
    session = mock_cluster_session(
        {CHECKPOINT_DIR_KEY: "hdfs:///scratch/"}, "hdfs://names/scratch/1"
    )
    assert get_shared_folder(session) == "hdfs://names/scratch/1"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_task_retries_do_not_change_ids(spark, odd_dir, like_a_cluster):
    silver_df = fail_first_attempt(
        read_latest_run(spark, odd_dir, "silver_rows").repartition(2)
    )
    assert_matches_sql(
        gold.build_fact_table(silver_df),
        get_sql_spec(gold.build_fact_album_parada),
        odd_dir,
    )


def test_task_retries_do_not_duplicate_snapshot_rows(spark, store):
    store.write_each(
        fail_first_attempt(spark.range(100, numPartitions=2)), col("id") % 2, ["0", "1"]
    )
    assert_same_rows(store.read(["1"], "id bigint"), [(i,) for i in range(1, 100, 2)])


def test_job_failure_is_raised_after_concurrent_jobs_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
