"""Dimension tables with consecutive surrogate keys assigned in order of first appearance."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull

from chartlake.operators.dedup import get_first_occurrences
from chartlake.operators.ordering import number_rows
from chartlake.runtime import write_scratch


class DimensionUpdate(NamedTuple):
    """Result of extending a dimension: the newly `added` members and the surrogate `keys` of all input members."""

    added: DataFrame
    keys: DataFrame


def build_dimension(
    df: DataFrame,
    natural_keys: Sequence[str],
    surrogate_key: str,
    order: str = "row_id",
) -> DataFrame:
    """Build a dimension with one row per distinct natural key, including null, and surrogate keys starting at 1."""
    return number_rows(
        get_first_occurrences(df, natural_keys, order),
        [order],
        surrogate_key,
        keep=natural_keys,
    )


def extend_dimension(
    dimension: DataFrame,
    df: DataFrame,
    natural_keys: Sequence[str],
    surrogate_key: str,
    order: str = "row_id",
) -> DimensionUpdate:
    """Assign surrogate keys to the members in `df`. Existing ones reuse their lowest key; new ones get the next keys.

    Both tables are unioned and aggregated together, which takes a single shuffle and avoids skew from hot keys.
    """
    combined = dimension.select(*natural_keys, surrogate_key).unionByName(
        df.select(*natural_keys, order), allowMissingColumns=True
    )
    members = combined.groupBy(*natural_keys).agg(
        F.min(surrogate_key).alias(surrogate_key), F.min(order).alias(order)
    )
    incoming = write_scratch(members.filter(isnotnull(order)))
    added = number_rows(
        incoming.filter(isnull(surrogate_key)),
        [order],
        surrogate_key,
        keep=natural_keys,
        after=get_max_key(dimension, surrogate_key),
    )
    return DimensionUpdate(
        added, incoming.filter(isnotnull(surrogate_key)).drop(order).unionByName(added)
    )


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum value of `key_col`, or 0 for an empty table."""
    return df.agg(F.max(key_col)).first()[0] or 0


def get_min_keys(
    dimension: DataFrame, natural_keys: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Return the lowest surrogate key per member, resolving duplicates left by repeated loads."""
    return get_first_occurrences(dimension, natural_keys, surrogate_key)
