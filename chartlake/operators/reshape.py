"""Reshape delimited strings into rows or columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, isnotnull, lit, posexplode

from chartlake.functions.text import list_tokens, strip_whitespace


def explode_delimited(
    df: DataFrame,
    column: str,
    token_col: str,
    separator: str = ",",
    trim_tokens: bool = False,
) -> DataFrame:
    """Explode `column` into one row per token, keeping the other columns and adding a 1-based `token_no`.

    An empty string yields one empty token, and null yields no rows. Requires no shuffle or join.
    """
    other_cols = [name for name in df.columns if name != column]
    exploded = df.select(
        *other_cols,
        posexplode(list_tokens(column, separator)).alias("token_no", token_col),
    )
    token_expr = strip_whitespace(token_col) if trim_tokens else col(token_col)
    return exploded.withColumns(
        {"token_no": col("token_no") + 1, token_col: token_expr}
    )


def split_to_columns(
    df: DataFrame, column: str, separator: str = ",", width: int | None = None
) -> DataFrame:
    """Split `column` into null-padded columns `0` to `width - 1`. `width` defaults to the maximum token count."""
    tokenized = df.withColumn("_tokens", list_tokens(column, separator)).drop(column)
    if width is None:
        width = tokenized.agg(F.max(array_size("_tokens"))).first()[0] or 0
    return tokenized.selectExpr(
        "*", *[f"get(_tokens, {i}) AS `{i}`" for i in range(width)]
    ).drop("_tokens")


def unpivot_slots(
    wide_df: DataFrame, id_cols: Sequence[str], token_col: str
) -> DataFrame:
    """Unpivot `split_to_columns` output to `id_cols`, `slot` and `token_col`. Drops nulls but keeps empty tokens."""
    slot_cols_sql = ", ".join(
        f"`{name}`" for name in wide_df.columns if name not in id_cols
    )
    # Build the array separately: inside the generator, a wide array compiles to a method too large for the JVM's JIT.
    array_df = wide_df.select(
        *id_cols, expr(f"array({slot_cols_sql})").cast("array<string>").alias("_cells")
    )
    return array_df.select(
        *id_cols, posexplode("_cells").alias("slot", token_col)
    ).filter(isnotnull(token_col))


def union_batches(batches: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union batches by column name, storing each batch's name in `label_col`. Missing columns are filled with null."""
    labeled = (
        batch.withColumn(label_col, lit(name)) for name, batch in batches.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labeled
    )
