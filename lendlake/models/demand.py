"""Forecast daily loans per branch."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lendlake.functions.dates import days_between, explode_date_range
from lendlake.models import quality
from lendlake.operators.loans import filter_to_known_branches
from lendlake.sources import Source, Warehouse, load
from lendlake.sources.scratch import materialize

_YEAR_DAYS = 52 * 7
_LEVEL_DAYS = 8 * 7
_SHARE_HALF_LIFE = 180
# Pseudo-counts (in loans) for smoothing towards no seasonal change and the network's weekday profile.
_SEASON_PRIOR = 100
_WEEKDAY_PRIOR = 2000


def branch_demand_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_day: date = date(2024, 10, 18),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual loans per branch for `days` days starting at `first_day`.

    The forecast is the product of the network's expected daily loans, the branch's share and a
    weekday factor, using only loans issued before `first_day`. The quality table compares its
    squared error with a seasonal naive baseline that repeats the last week.
    """
    tables = load(spark, source)
    last_day = first_day + timedelta(days - 1)
    daily_loans = materialize(
        filter_to_known_branches(
            tables.loans.filter(col("issued_date") <= last_day), tables
        )
        .groupBy("branch_id", col("issued_date").alias("day"))
        .agg(count("*").alias("actual"))
    )
    history = daily_loans.withColumn("age", days_between("day", first_day)).filter(
        col("age") > 0
    )
    forecast = col("weight") * _network_level(history, days)
    forecast_df = (
        tables.branch.select(
            "branch_id", explode_date_range(first_day, last_day).alias("day")
        )
        .withColumn("weekday", F.weekday("day"))
        .join(_weekday_weights(history), ["branch_id", "weekday"], "left")
        .join(daily_loans, ["branch_id", "day"], "left")
        .select("branch_id", "day", forecast.alias("forecast"), "actual", "last_week")
        .fillna(0)
    )

    def sum_squared_errors(column: str) -> Column:
        return F.sum((col(column) - col("actual")) ** 2)

    with Warehouse(spark, output).release() as draft:
        forecast_df = draft.replace(
            "branch_demand_forecast", forecast_df, remarks=["last_week"]
        )
        metrics = forecast_df.agg(
            sum_squared_errors("forecast").alias("squared_error"),
            sum_squared_errors("last_week").alias("baseline_squared_error"),
        )
        quality.report(draft, "branch_demand_forecast", metrics)
    return forecast_df.drop("last_week")


def _sum_loans_in_age_range(min_age: int, max_age: int) -> Column:
    return zeroifnull(F.sum(when(col("age").between(min_age, max_age), col("actual"))))


def _network_level(history: DataFrame, days: int) -> float:
    """Estimate network-wide daily loans as the recent mean scaled by last year's seasonal change."""
    recent_loans, last_year_base, last_year_horizon, history_days = history.agg(
        _sum_loans_in_age_range(1, _LEVEL_DAYS),
        _sum_loans_in_age_range(_YEAR_DAYS + 1, _YEAR_DAYS + _LEVEL_DAYS),
        _sum_loans_in_age_range(_YEAR_DAYS - days + 1, _YEAR_DAYS),
        F.max("age"),
    ).first()
    level = recent_loans / min(_LEVEL_DAYS, history_days or 1)
    if not last_year_base:
        return level
    baseline = last_year_base * min(days, _YEAR_DAYS) / _LEVEL_DAYS
    return level * (last_year_horizon + _SEASON_PRIOR) / (baseline + _SEASON_PRIOR)


def _weekday_weights(history: DataFrame) -> DataFrame:
    """Compute `weight` (relative to the network's daily mean) and `last_week` per branch and weekday."""
    decayed_loans = col("actual") * F.pow(lit(0.5), col("age") / _SHARE_HALF_LIFE)
    weekday = F.weekday("day")
    last_week = when(col("age") <= 7, col("actual"))
    weekday_aggs = [
        struct(
            lit(day_index).alias("weekday"),
            F.sum(when(weekday == day_index, decayed_loans).otherwise(0)).alias(
                "loans"
            ),
            F.sum(when(weekday == day_index, last_week)).alias("last_week"),
        )
        for day_index in range(7)
    ]

    # These window functions process only seven rows per branch.
    def sum_loans(*keys: str) -> Column:
        return F.sum("loans").over(Window.partitionBy(*keys))

    prior_share = try_divide(sum_loans("weekday"), sum_loans())
    weekday_share = (col("loans") + prior_share * _WEEKDAY_PRIOR) / (
        sum_loans("branch_id") + _WEEKDAY_PRIOR
    )
    return (
        history.groupBy("branch_id")
        .agg(array(*weekday_aggs).alias("week"))
        .select("branch_id", inline("week"))
        .withColumn(
            "weight",
            try_divide(sum_loans("branch_id"), sum_loans()) * weekday_share * 7,
        )
    )
