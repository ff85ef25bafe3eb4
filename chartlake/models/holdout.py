"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, when


def is_held_out(id_col: str) -> Column:
    """Flag every fifth ID as held out, so the split stays stable as the table grows or is repartitioned."""
    return col(id_col) % 5 == 0


def data_split(id_col: str, label_col: str) -> Column:
    """Assign each row to 'train' or 'test', or to 'unlabelled' if its label is null."""
    return (
        when(isnull(label_col), "unlabelled")
        .when(is_held_out(id_col), "test")
        .otherwise("train")
    )
