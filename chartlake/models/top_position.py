"""Predict whether an album ranks in the top three on its page, using only its chart entries."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    size,
    sqrt,
)

from chartlake.functions.entries import extract_peaks, extract_week_counts
from chartlake.functions.text import parse_ascii_int, list_tokens, stringify
from chartlake.models.holdout import data_split
from chartlake.runtime import materialize
from chartlake.sources.tables import read_latest_run

TOP_RANK_THRESHOLD = 3


def with_features(bronze_df: DataFrame) -> DataFrame:
    """Add log-scaled `features`: counts of entries, peaks, number ones and top tens, a peak score and total weeks."""
    entries = stringify("entradas_nas_paradas")
    parsed = bronze_df.withColumns(
        {"peaks": extract_peaks(entries), "weeks": extract_week_counts(entries)}
    )
    raw_features = [
        size(array_remove(list_tokens(entries), "")),
        size("peaks"),
        size(F.filter("peaks", lambda peak: peak <= 1)),
        size(F.filter("peaks", lambda peak: peak <= 10)),
        aggregate("peaks", lit(0.0), lambda acc, peak: acc + 1 / sqrt(peak + 1)),
        aggregate("weeks", lit(0.0), lambda acc, weeks: acc + weeks),
    ]
    return parsed.select(
        *bronze_df.columns, array(*map(log1p, raw_features)).alias("features")
    )


def fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression of `is_top` on `features` and return the probability as a column expression."""
    num_rows, num_positives = train_df.agg(count("*"), count_if("is_top")).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    examples = train_df.withColumns(
        {"label": col("is_top").cast("double"), "features": array_to_vector("features")}
    )
    model = LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4).fit(examples)
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def score_top_positions(bronze_df: DataFrame) -> DataFrame:
    """Predict each row's `probability` of a top rank with a model fitted on the 'train' split only."""
    labeled = with_features(bronze_df).withColumn(
        "is_top", parse_ascii_int("posicao") <= TOP_RANK_THRESHOLD
    )
    split = data_split("row_id", "is_top").alias("data_split")
    features_df = materialize(labeled.select("row_id", split, "is_top", "features"))
    probability = fit_logistic_regression(
        features_df.filter(col("data_split") == "train")
    )
    return features_df.withColumn("probability", probability).drop("features")


def predict_top_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict top-three probabilities for the latest bronze run, including rows whose rank cannot be parsed."""
    return score_top_positions(read_latest_run(spark, data_dir, "bronze_rows"))
