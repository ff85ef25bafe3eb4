"""Name normalization for accent-, case- and whitespace-insensitive matching."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType


def normalize_name(name: Column | str) -> Column:
    """Apply NFD normalization, remove nonspacing marks, lowercase, then trim and collapse whitespace.

    Runs as a Python UDF because Spark has no built-in Unicode normalization. Deduplicate names before applying it.
    """
    return arrow_udf(_normalize_batch, StringType())(name)


def _normalize_batch(names: pa.Array) -> pa.Array:
    return pa.array(
        [name and _normalize(name) for name in names.to_pylist()], pa.string()
    )


def _normalize(name: str) -> str:
    if not name.isascii():
        name = "".join(
            char
            for char in unicodedata.normalize("NFD", name)
            if unicodedata.category(char) != "Mn"
        )
    return " ".join(name.lower().split())
