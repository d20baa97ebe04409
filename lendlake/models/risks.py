"""Risk models for late returns, book damage and member churn."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, greatest, lit, log1p, when

from lendlake.functions.dates import days_between, first_day_within_months
from lendlake.models import logistic, quality
from lendlake.operators.loans import (
    days_kept,
    with_book,
    with_damage,
    with_member,
    with_returns,
)
from lendlake.policy import ACTIVE_MONTHS, AS_OF, LOAN_DAYS
from lendlake.sources import Source, Warehouse, load
from lendlake.sources.scratch import materialize

# Categorical columns whose historical outcomes help predict the outcome of a new loan.
_TARGET_ENCODED_COLUMNS = ("issued_member_id", "category", "author")


def late_return_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_day: date = date(2024, 7, 1),
    last_day: date = date(2024, 10, 15),
    loan_days: int = LOAN_DAYS,
) -> DataFrame:
    """Predict the probability that each loan issued in a date range is not returned on time.

    The model is trained on loans due before `first_day`, so data from that date onward cannot leak
    into the scores. Features are the target-encoded member, category and author, the rental price,
    and member tenure.
    """
    tables = load(spark, source)
    issued_date = col("issued_date")
    is_training = issued_date < first_day - timedelta(loan_days)
    is_scoring = issued_date.between(first_day, last_day)
    loans = with_returns(tables.loans.filter(is_training | is_scoring), tables.returns)
    loans = with_member(loans, tables.members, "reg_date", how="left")
    loans = with_book(
        loans, tables.books, "category", "author", "rental_price", how="left"
    )
    is_late = ~(days_kept() <= loan_days).eqNullSafe(True)
    dataset = loans.select(
        "issued_id",
        *_TARGET_ENCODED_COLUMNS,
        _log_scale(col("rental_price")).alias("price"),
        _log_scale(floor(days_between("reg_date", issued_date) / 365)).alias("tenure"),
        is_late.alias("is_late"),
        when(is_training, is_late).alias("label"),
    )
    return _score_loans(
        output, "late_return_risk", dataset, ["price", "tenure"], "is_late"
    )


def damage_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_day: date = date(2024, 7, 1),
    last_day: date = AS_OF,
) -> DataFrame:
    """Predict the probability that each book returned in a date range is damaged.

    The model is trained on loans returned before `first_day`. Features are the target-encoded
    member, category and author, the rental price, and the loan duration.
    """
    tables = load(spark, source)
    return_date = col("return_date")
    loans = with_returns(tables.loans, tables.returns).filter(return_date <= last_day)
    loans = with_damage(loans, tables["damage_reports"])
    loans = with_book(
        loans, tables.books, "category", "author", "rental_price", how="left"
    )
    dataset = loans.select(
        "issued_id",
        *_TARGET_ENCODED_COLUMNS,
        _log_scale(col("rental_price")).alias("price"),
        _log_scale(floor(days_kept() / LOAN_DAYS)).alias("periods_kept"),
        col("damaged").alias("is_damaged"),
        when(return_date < first_day, col("damaged")).alias("label"),
    )
    return _score_loans(
        output, "damage_risk", dataset, ["price", "periods_kept"], "is_damaged"
    )


def member_lapse_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_day: date = date(2024, 4, 1),
    last_day: date = AS_OF,
    months: int = ACTIVE_MONTHS,
) -> DataFrame:
    """Predict the probability that each member active just before a period has no loans during it.

    The model is trained on the period of equal length preceding `first_day`. Features are visit
    recency, visit frequency and member tenure.
    """
    tables = load(spark, source)
    loans = tables.loans.filter(col("issued_date") <= last_day)
    visits = materialize(loans.select("issued_member_id", "issued_date").distinct())
    train_end = first_day - timedelta(1)
    train_df = _build_churn_dataset(
        visits, tables.members, train_end - (last_day - first_day), train_end, months
    )
    scoring_df = _build_churn_dataset(
        visits, tables.members, first_day, last_day, months
    )
    features = [
        _log_scale(col(name)) for name in ("recent", "earlier", "weeks_away", "years")
    ]
    model = logistic.fit(train_df.withColumnRenamed("lapsed", "label"), features)
    return _score_and_publish(
        output, "member_lapse_risk", model, scoring_df, features, "member_id", "lapsed"
    )


def _build_churn_dataset(
    visits: DataFrame, members: DataFrame, first_day: date, last_day: date, months: int
) -> DataFrame:
    """Build churn features and the `lapsed` label for members active the day before `first_day`."""
    visit_date = col("issued_date")
    active_from = first_day_within_months(first_day - timedelta(1), months)
    activity = visits.groupBy("issued_member_id").agg(
        count_if((visit_date >= active_from) & (visit_date < first_day)).alias(
            "recent"
        ),
        count_if(visit_date < active_from).alias("earlier"),
        (
            days_between(F.max(when(visit_date < first_day, visit_date)), first_day) / 7
        ).alias("weeks_away"),
        (count_if(visit_date.between(first_day, last_day)) == 0).alias("lapsed"),
    )
    return (
        with_member(activity.filter(col("recent") > 0), members, "reg_date")
        .withColumn("years", days_between("reg_date", first_day) / 365)
        .withColumnRenamed("issued_member_id", "member_id")
    )


def _log_scale(value: Column) -> Column:
    """Apply a log1p transform, treating null and negative values as zero."""
    return log1p(greatest(value, lit(0)))


def _score_loans(
    output: str | None,
    job_name: str,
    df: DataFrame,
    numeric_cols: Sequence[str],
    outcome_col: str,
) -> DataFrame:
    df = logistic.with_target_encoding(df, _TARGET_ENCODED_COLUMNS)
    features = [
        col(name)
        for name in (
            *(f"{key}_record" for key in _TARGET_ENCODED_COLUMNS),
            *numeric_cols,
        )
    ]
    model = logistic.fit(df, features)
    scoring_df = df.filter(col("label").isNull())
    return _score_and_publish(
        output, job_name, model, scoring_df, features, "issued_id", outcome_col
    )


def _score_and_publish(
    output: str | None,
    job_name: str,
    model: logistic.Model,
    df: DataFrame,
    features: Sequence[Column],
    key: str,
    outcome_col: str,
) -> DataFrame:
    """Save the model, score `df` with the saved copy, and publish scores and quality metrics."""
    with Warehouse(df.sparkSession, output).release() as draft:
        if isinstance(model, float):
            draft.marks[f"{job_name}_model"] = model
        else:
            model_path = draft.marks[f"{job_name}_model"] = draft.new_folder(
                f"{job_name}_model"
            )
            model.save(model_path)
            model = LogisticRegressionModel.load(model_path)
        predictions = logistic.score(model, df, features)
        predictions = draft.replace(
            job_name, predictions.select(key, "risk", outcome_col)
        )
        quality.report(
            draft, job_name, quality.evaluate_risk_scores(predictions, outcome_col)
        )
    return predictions
