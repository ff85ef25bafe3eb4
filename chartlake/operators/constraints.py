"""Not-null, primary key and length checks that catch violations in Spark before they fail a database load."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length, col, count, isnull, lit, octet_length


def any_null(columns: Sequence[Column | str]) -> Column:
    return reduce(or_, map(isnull, columns), lit(False))


def split_incomplete(
    df: DataFrame, required_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (complete, incomplete) by nulls in `required_cols`. Empty strings count as present."""
    has_null = any_null(required_cols)
    return df.filter(~has_null), df.filter(has_null)


def find_primary_key_violations(
    df: DataFrame, key_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return keys that are duplicated or contain a null, with `copies`, any named `aggregates` and `has_null`."""
    key_counts = df.groupBy(*key_cols).agg(
        count("*").alias("copies"),
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return key_counts.withColumn("has_null", any_null(key_cols)).filter(
        (col("copies") > 1) | col("has_null")
    )


def exceeds_max_length(column: str, max_length: int) -> Column:
    """Check whether a string is longer than `max_length` code points."""
    # The byte length check is cheap and skips the character count for nearly all values.
    return (octet_length(column) > max_length) & (char_length(column) > max_length)


def find_length_violations(
    df: DataFrame, row_key: str, columns: Sequence[str], max_length: int
) -> DataFrame:
    """Return a row of `row_key`, `column_name` and `chars` for each value longer than `max_length` code points."""
    invalid_df = df.filter(
        reduce(or_, (exceeds_max_length(name, max_length) for name in columns))
    )
    lengths = invalid_df.select(
        row_key, *[char_length(name).alias(name) for name in columns]
    )
    return lengths.unpivot(row_key, list(columns), "column_name", "chars").filter(
        col("chars") > max_length
    )
