"""Exact monetary arithmetic. Amounts use decimal types end to end."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(20, 2)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts in a group, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the amounts in a group, or zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def calculate_fine(days: Column, daily_rate: Decimal) -> Column:
    """Calculate the fine for `days` days at `daily_rate`."""
    return (days * lit(Decimal(str(daily_rate)))).cast(TOTAL_TYPE)
