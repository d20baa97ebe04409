"""Test running aggregates and ranks on skewed data against a plain Python reference."""

import random

import pytest
from pyspark.sql.functions import col

from lendlake.operators.ranking import with_rank_stats
from lendlake.operators.scans import OrderedGroups, first_after, last_before, sum_before
from lendlake.session import literal_rows
from tests.support import assert_rows, rows_of

_rng = random.Random(0)
ROWS = [
    (
        _rng.choice(["hot"] * 8 + ["a", "z", None, None]),
        n,
        _rng.choice([None] * 60 + [0, 1, 5]),
    )
    for n in range(800)
]
COLUMNS = "key string, n int, value int"


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_running_aggregates_span_chunk_boundaries(request, session):
    df = literal_rows(request.getfixturevalue(session), ROWS, COLUMNS)
    value_col = col("value")
    result_df = OrderedGroups.of(df, ["key"], ["n"]).scan(
        total=sum_before(value_col),
        previous=last_before(value_col),
        following=first_after(value_col),
    )
    expected = []
    for key, n, value in ROWS:
        non_null = [(m, v) for k, m, v in ROWS if k == key and v is not None]
        before = [v for m, v in non_null if m < n]
        after = [v for m, v in non_null if m > n]
        expected.append(
            (key, n, value, sum(before), [None, *before][-1], [*after, None][0])
        )
    assert_rows(result_df, expected)


def test_hot_key_is_split_across_chunks(scattered):
    groups = OrderedGroups.of(literal_rows(scattered, ROWS, COLUMNS), ["key"], ["n"])
    assert (
        max(size for _, size in rows_of(groups.rows.groupBy("chunk").count()))
        < len(ROWS) / 4
    )


def test_histogram_rank_stats_match_reference(scattered):
    rows = [(key, n, value or 0) for key, n, value in ROWS]
    expected = []
    for key, n, value in rows:
        group = [v for k, _, v in rows if k == key]
        below = sum(v < value for v in group)
        above = sum(v > value for v in group)
        expected.append((key, n, value, below, above, len(group), sum(group)))
    assert_rows(
        with_rank_stats(literal_rows(scattered, rows, COLUMNS), ["key"], "value"),
        expected,
    )
