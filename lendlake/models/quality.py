"""Compute and report model evaluation metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, zeroifnull

from lendlake.operators.scans import OrderedGroups, sum_before
from lendlake.sources.warehouse import Draft

log = logging.getLogger(__name__)


def report(draft: Draft, job: str, metrics: DataFrame) -> None:
    """Write a single row of metrics to the job's quality table and log it."""
    stored = draft.replace(f"{job}_quality", metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", job, stored.first().asDict())


def evaluate_risk_scores(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the row count, exact ROC AUC, mean `risk` and observed positive rate."""
    positives = col("hits")
    negatives = col("misses")
    n_rows = F.sum(positives + negatives)
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    counts_by_risk = predictions.groupBy("risk").agg(
        count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
    )
    return (
        OrderedGroups.of(counts_by_risk, [], ["risk"])
        .scan(misses_below=sum_before(negatives))
        .withColumn("ordered_pairs", positives * (col("misses_below") + negatives / 2))
        .agg(
            zeroifnull(n_rows).alias("rows"),
            try_divide(F.sum("ordered_pairs"), n_pairs).alias("auc"),
            (F.sum(col("risk") * (positives + negatives)) / n_rows).alias("mean_risk"),
            (F.sum(positives) / n_rows).alias("true_share"),
        )
    )
