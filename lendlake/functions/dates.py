"""Date arithmetic based on calendar boundaries crossed rather than elapsed time."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    trunc,
)

type Day = Column | str | date

_DAYS_PER_WORD = 62


def _to_column(value: Day) -> Column:
    if isinstance(value, date):
        return lit(to_calendar_date(value))
    return col(value) if isinstance(value, str) else value


def to_calendar_date(value: date) -> date:
    """Return the date part of a date or datetime."""
    return value.date() if isinstance(value, datetime) else value


def days_between(start: Day, end: Day) -> Column:
    """Count calendar days from `start` to `end`; negative if `end` is earlier."""
    return datediff(_to_column(end), _to_column(start)).cast("long")


def month_start(day: Day) -> Column:
    """Truncate `day` to the first day of its month."""
    return trunc(_to_column(day), "month")


def month_number(day: Day) -> Column:
    """Return a month index for `day` that increases by one each month, across years."""
    return F.year(_to_column(day)) * 12 + F.month(_to_column(day))


def count_month_boundaries(start: Day, end: Day) -> Column:
    """Count month boundaries from `start` to `end`; 31 January to 1 February counts as one."""
    return (month_number(end) - month_number(start)).cast("long")


def first_day_within_months(as_of: date, months: int) -> date:
    """Return the earliest date at most `months` month boundaries before `as_of`.

    Filtering on this cutoff allows predicate pushdown; filtering on a computed difference does not.
    """
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return date(year, month + 1, 1)


def first_day_within_days(as_of: date, days: int) -> date:
    """Return the earliest date that starts at most `days` days before `as_of`.

    A plain date is treated as midnight; any later time of day advances the cutoff by one day.
    """
    past_midnight = isinstance(as_of, datetime) and as_of.time() != time.min
    return to_calendar_date(as_of) - timedelta(days - past_midnight)


def explode_date_range(start: date, end: date) -> Column:
    """Generate one row per date from `start` to `end`, inclusive."""
    if start > end:
        raise ValueError(f"the period from {start} to {end} is empty")
    return explode(sequence(_to_column(start), _to_column(end)))


def count_covered_days(start: Column, stop: Column, days: int) -> Column:
    """Count the days in `[0, days)` covered by any `[start, stop)` interval in the group.

    Intervals are encoded as bitmasks and OR-ed, so overlaps count once without sorting the group,
    and the aggregation buffer has a small fixed size regardless of the row count.
    """

    def mask_before(day: Column, offset: int) -> Column:
        word_size = min(_DAYS_PER_WORD, days - offset)
        num_bits = least(greatest(day - offset, lit(0)), lit(word_size)).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), num_bits) - 1

    masks = (
        mask_before(stop, offset).bitwiseAND(bitwise_not(mask_before(start, offset)))
        for offset in range(0, days, _DAYS_PER_WORD)
    )
    return sum(bit_count(bit_or(mask)) for mask in masks).cast("long")
