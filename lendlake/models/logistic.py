"""Logistic regression on a few numeric features, and target encoding from historical labels."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, log, zeroifnull

from lendlake.operators.joins import join_aggregates
from lendlake.sources.scratch import (
    drop_materialized,
    materialize_all,
    materialize_with_metrics,
)

type Model = LogisticRegressionModel | float

# Smoothing strength: at this many labelled rows, a value's own rate and the prior have equal weight.
_PRIOR_ROWS = 15


def with_target_encoding(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target-encode each key as `KEY_record`, its value's smoothed shift in the log odds of `label`.

    Rows to be scored have a null `label` and do not affect the encoding. Labelled rows use
    leave-one-out encoding to avoid overfitting from target leakage.
    """
    label = col("label").cast("long")
    df, n_positive, n_labelled = materialize_with_metrics(
        df, count_if("label"), count("label")
    )
    base_rate = (n_positive + 1) / (n_labelled + 2)
    other_positives = col("hits") - zeroifnull(label)
    other_labelled = col("known") - label.isNotNull().cast("long")
    rate = (other_positives + base_rate * _PRIOR_ROWS) / (other_labelled + _PRIOR_ROWS)
    shift = log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))

    agg_exprs = [count_if("label").alias("hits"), count("label").alias("known")]
    counts_by_key = materialize_all(*(df.groupBy(key).agg(*agg_exprs) for key in keys))
    for key, counts in zip(keys, counts_by_key, strict=True):
        df = (
            join_aggregates(df, counts, key)
            .withColumn(f"{key}_record", shift)
            .drop("hits", "known")
        )
    return df


def fit(examples: DataFrame, features: Sequence[Column]) -> Model:
    """Fit a logistic regression on all rows with a non-null `label`.

    Training requires both classes. If either is missing, return a constant probability estimated
    with Laplace smoothing (the rule of succession).
    """
    vector = array_to_vector(array(*features)).alias("features")
    training_df, n_positive, n_labelled = materialize_with_metrics(
        examples.dropna(subset="label").select(col("label").cast("double"), vector),
        count_if(col("label") == 1),
        count("*"),
    )
    try:
        if n_positive in (0, n_labelled):
            return (n_positive + 1) / (n_labelled + 2)
        return LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-5).fit(training_df)
    finally:
        drop_materialized(training_df)


def score(model: Model, df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add a `risk` column with the predicted probability of the positive class."""
    if isinstance(model, float):
        return df.withColumn("risk", lit(model))
    predictions = model.transform(
        df.withColumn("features", array_to_vector(array(*features)))
    )
    return predictions.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )
