import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame
from chartlake.session import build_session
from chartlake.sources.snapshots import SnapshotStore
from tests.support.made_up import generate_edge_case_tables, write_tables
from tests.support.plans import find_antipatterns, get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Test tables are tiny, so use small memory pages and fast JIT compilation.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session options for one test."""
    original_options = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_options.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(autouse=True)
def executed_plans(monkeypatch) -> Iterator[list[str]]:
    """Record the physical plan of every write, checkpoint and collect. Fail the test if any has an antipattern."""
    plans = []

    def with_plan_recording(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect", "count", "toArrow", "toPandas"):
        monkeypatch.setattr(
            DataFrame, name, with_plan_recording(getattr(DataFrame, name))
        )
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_recording(DataFrame.write.fget))
    )
    yield plans
    for plan in plans:
        assert not find_antipatterns(plan), plan
