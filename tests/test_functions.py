"""Tests comparing column expressions with plain Python reference implementations."""

import os
import random
from datetime import date, timedelta
from itertools import product

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lendlake.functions import dates, text
from lendlake.session import literal_rows
from tests.support import assert_rows


def boundaries(start: date, end: date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)), st.integers(-3, 40))
def test_first_day_within_months_returns_earliest_qualifying_date(as_of, months):
    first_day = dates.first_day_within_months(as_of, months)
    assert boundaries(first_day, as_of) == months
    assert boundaries(first_day - timedelta(1), as_of) == months + 1


def test_date_differences_count_calendar_boundaries(spark):
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29), date(2023, 12, 31)]
    pairs = list(product(days, days))
    result = literal_rows(spark, pairs, "a date, b date").select(
        "*", dates.days_between("a", "b"), dates.count_month_boundaries("a", "b")
    )
    assert_rows(result, [(a, b, (b - a).days, boundaries(a, b)) for a, b in pairs])


def test_count_covered_days_counts_overlaps_once(spark):
    rng = random.Random(0)
    spans = [
        (n % 60, rng.randrange(-20, 150), rng.randrange(-20, 150)) for n in range(150)
    ]
    covered = dates.count_covered_days(col("first"), col("stop"), 125)
    result = (
        literal_rows(spark, spans, "key int, first int, stop int")
        .groupBy("key")
        .agg(covered)
    )
    expected = [
        (
            key,
            sum(
                any(k == key and a <= day < b for k, a, b in spans)
                for day in range(125)
            ),
        )
        for key in range(60)
    ]
    assert_rows(result, expected)


def test_tidy_normalizes_only_case_and_ascii_spaces(spark):
    cases = [
        ("  A   B c ", "a b c"),
        ("\tÉ\xa0\xa0", "\té\xa0\xa0"),
        ("  ", ""),
        (None, None),
    ]
    df = literal_rows(spark, cases, "raw string, tidied string")
    assert_rows(df.select("raw", text.tidy("raw")), cases)


def test_common_prefix_counts_code_points(spark):
    words = ["", "a", "ab", "📚", "📚a", "📚📖", "📖"]
    pairs = list(product(words, words))
    result = literal_rows(spark, pairs, "a string, b string").select(
        "*", text.common_prefix_length(col("a"), col("b"))
    )
    assert_rows(result, [(a, b, len(os.path.commonprefix([a, b]))) for a, b in pairs])
