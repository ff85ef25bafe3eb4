"""Apply vectorized Python functions to a column in size-bounded slices."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

# Target slice size, in string bytes or list elements. Intermediate arrays are roughly 20x larger.
SLICE_SIZE = 2**20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_arrow_columns(
    df: DataFrame, source: Column | str, compute: Callable[[pa.Array], dict], ddl: str
) -> DataFrame:
    """Add the columns declared in `ddl`. `compute` maps each slice of `source` to a dict keyed by column name.

    Only `source`, a string or array column, is serialized to Python. Values are never split or truncated, and invalid
    UTF-8 bytes in a string are replaced with U+FFFD. Unless already set on the session, the Arrow batch size is
    lowered to two slices, because Spark's default is sized for narrow rows.
    """
    if not isinstance(df.select(source).schema[0].dataType, ArrayType):
        source = make_valid_utf8(source)
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, str(2 * SLICE_SIZE))
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in map(compute, iter_slices(batch)):
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused across tasks, and Arrow would otherwise retain the largest slice's memory.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic. The flag only prevents the optimizer from re-evaluating it for a downstream filter.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    temp_col = temp_column_name()
    computed_df = df.withColumn(temp_col, udf(source))
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def filter_by_computed_columns(
    df: DataFrame,
    text_col: str,
    add_columns: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter rows by a `condition` on the columns `add_columns` derives from `text_col`, keeping the input schema."""
    packed_df = df.select(struct("*").alias("row"), col(text_col).alias("text"))
    return add_columns(packed_df).where(condition).select("row.*")


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `SLICE_SIZE` bytes or list elements, without splitting any value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy() + 1)
    num_slices = max(1, round(offsets[-1] / SLICE_SIZE))
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], num_slices + 1))
    )
    for start, end in zip(boundaries, boundaries[1:]):
        yield values.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
