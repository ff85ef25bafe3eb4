"""Helpers for training small models on a bounded sample of a DataFrame and scoring all of its rows in Spark."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, lit, pmod, xxhash64

from chartlake.llm.batches import temp_column_name, with_arrow_columns

_NUM_HASH_BUCKETS = 2**53


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble feature columns into an array of doubles, replacing nulls with 0."""
    return array(*[coalesce(feature.cast("double"), lit(0.0)) for feature in features])


def prefilter_labelled_rows(
    df: DataFrame, labels: DataFrame, key_col: str = "doc_id", slots: int = 2**20
) -> DataFrame:
    """Keep all rows whose key has a label, with few false positives as long as there are fewer labels than `slots`.

    This avoids computing features for rows that are not used in training. `df` is not shuffled: label keys are hashed
    into `slots` buckets and only the occupied bucket IDs are broadcast, which bounds the broadcast size regardless of
    the number of labels.
    """
    bucket = pmod(xxhash64(col(key_col).cast("string")), lit(slots))
    bucket_col = temp_column_name()
    return df.join(
        broadcast(labels.select(bucket.alias(bucket_col)).distinct()),
        bucket == col(bucket_col),
        "semi",
    )


def build_labelled_examples(
    df: DataFrame, features: Column, labels: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Return `key`, `features` and `label` for rows labelled 0 or 1. Only these columns are shuffled.

    If a key has multiple labels, the minimum is used.
    """
    binary_labels = labels.select(
        col(key_col).alias("key"), col(label_col).cast("int").alias("label")
    )
    binary_labels = (
        binary_labels.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"))
    )
    return df.select(col(key_col).alias("key"), features.alias("features")).join(
        binary_labels, "key"
    )


def collect_training_sample(
    examples: DataFrame, n_features: int, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the `features` and `label` of at most `max_rows` examples, sampled by row hash.

    The sample does not depend on partitioning. Rows are filtered down to slightly more than `max_rows` before the
    sort, so the number of rows transferred is bounded regardless of the number of tasks.
    """
    fraction = min(1.0, (1.1 * max_rows + 100) / max(examples.count(), 1))
    hashed = examples.select(
        "features",
        "label",
        pmod(xxhash64(*examples.columns), lit(_NUM_HASH_BUCKETS)).alias("lot"),
    )
    sample = (
        hashed.filter(col("lot") < int(fraction * _NUM_HASH_BUCKETS))
        .orderBy("lot")
        .limit(max_rows)
        .toArrow()
    )
    return _to_matrix(sample["features"].combine_chunks(), n_features), sample[
        "label"
    ].to_numpy().astype(float)


def with_score(
    df: DataFrame,
    output_col: str,
    features: Column,
    score_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add a model score column by applying `score_fn` to each batch's feature matrix."""

    def score_batch(vectors: pa.Array) -> dict[str, np.ndarray]:
        return {output_col: score_fn(_to_matrix(vectors, len(vectors[0])))}

    return with_arrow_columns(df, features, score_batch, f"{output_col} double")


def _to_matrix(vectors: pa.Array, n_features: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), n_features)
