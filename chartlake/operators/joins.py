"""Joins on natural keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of `lookup_df` to `df` using null-safe equality.

    `on` lists the join keys, or maps key columns in `df` to those in `lookup_df`. Their types must match.

    The join condition starts with a hash of the keys, so the sort compares integers instead of strings. It also
    gives each side a dedicated shuffle, which adaptive query execution (AQE) needs to split skewed keys in `df`.
    No broadcast hint is set: Spark broadcasts `lookup_df` only if it estimates it to be small enough.
    """
    key_mapping = on if isinstance(on, Mapping) else {key: key for key in on}
    aliases = {key: f"_lookup_{key}" for key in key_mapping}
    hash_condition = xxhash64(*aliases) == xxhash64(*aliases.values())
    key_conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    aliased = lookup_df.withColumnsRenamed(
        {key_mapping[key]: alias for key, alias in aliases.items()}
    )
    return df.join(aliased, [hash_condition, *key_conditions], how).drop(
        *aliases.values()
    )
