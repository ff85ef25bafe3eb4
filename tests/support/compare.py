"""Compare Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def load(data_dir: str, table: str) -> list[SimpleNamespace]:
    """Read a Parquet table's rows without Spark."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual = (
        collect_rows(actual) if isinstance(actual, DataFrame | pa.Table) else actual
    )
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert expected.num_rows, "The comparison would prove nothing."
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} is not {expected.schema.types}"
    assert_same_rows(actual, collect_rows(expected))


def _non_float_sort_key(row: tuple) -> list:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
