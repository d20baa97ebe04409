"""Tests that estimates stay within error bounds and samples are unbiased and reproducible."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from lendlake.estimates import borrowers, loans
from lendlake.operators import sketches
from lendlake.sources import Tables, Warehouse, load
from lendlake.statements import load_statement
from tests.support import query, rows_of, sample_data_path

VISITS_SQL = f"""
WITH visits AS (
    SELECT branch_id, CAST(date_trunc('month', issued_date) AS DATE) AS month, issued_member_id
    FROM ({load_statement("reports/branch_loans")}) WHERE issued_member_id IS NOT NULL
)
"""


@pytest.fixture(params=["sample", "odd_source", "empty_source"])
def source(request):
    if request.param == "sample":
        return sample_data_path("sf0.1")
    return request.getfixturevalue(request.param)


def test_rolling_active_members(spark, source, output):
    exact = query(
        source,
        VISITS_SQL
        + """SELECT m.*, count(*) FILTER (v.month = m.month), count(DISTINCT issued_member_id)
        FROM (SELECT DISTINCT branch_id, month FROM visits) m JOIN visits v USING (branch_id)
        WHERE date_diff('month', v.month, m.month) BETWEEN 0 AND 7 GROUP BY ALL ORDER BY ALL""",
    ).fetchall()
    estimated = rows_of(borrowers.approx_active_members(spark, source, output))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], 0.05, 1
    )
    monthly_df = Warehouse(spark, output).read("monthly_borrowers")
    assert rows_of(borrowers.rolling_borrowers(monthly_df, 7)) == estimated


def test_branch_overlap_is_exact_below_sketch_capacity(spark, source):
    sql = (
        VISITS_SQL + "SELECT branch_id, list(issued_member_id) FROM visits GROUP BY ALL"
    )
    sets = {branch: set(members) for branch, members in query(source, sql).fetchall()}
    exact = [
        (a, b, len(sets[a] | sets[b]), len(sets[a] & sets[b]))
        for a in sets
        for b in sets
        if a < b
    ]
    assert rows_of(borrowers.approx_branch_overlap(spark, source)) == sorted(exact)


def test_branch_overlap_is_within_tolerance_above_sketch_capacity(spark):
    staff = spark.range(2).select(
        *(col("id").alias(name) for name in ("emp_id", "branch_id"))
    )
    loans_df = spark.range(600_000).selectExpr(
        "id % 2 AS issued_emp_id",
        "string(id div 2 + id % 2 * 200000) AS issued_member_id",
    )
    tables = Tables.of(
        branch=staff.drop("emp_id"), employees=staff, issued_status=loans_df
    )
    [(_, _, union_size, overlap_size)] = rows_of(
        borrowers.approx_branch_overlap(spark, tables)
    )
    assert union_size == pytest.approx(500_000, rel=0.05)
    assert overlap_size == pytest.approx(100_000, abs=0.01 * 500_000)


def assert_popular_titles_within_bounds(spark, tables: Tables) -> None:
    exact = dict(rows_of(tables.loans.groupBy("issued_book_name").count().dropna()))
    total = sum(exact.values())
    actual = rows_of(loans.approx_popular_titles(spark, tables))
    assert {row[0] for row in actual} >= {
        title for title in exact if exact[title] * 1000 >= total
    }
    for title, count, total_loans in actual:
        assert total_loans == total and exact[title] >= 0.0008 * total
        assert abs(count - exact[title]) <= 0.0002 * total


def test_popular_titles(scattered, source):
    assert_popular_titles_within_bounds(scattered, load(scattered, source))


def test_popular_titles_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_MERGE", 2)
    title_sql = (
        "string(CASE id % 4 WHEN 0 THEN id % 1000 WHEN 1 THEN id % 1300 ELSE id END)"
    )
    loans_df = spark.range(400_000, numPartitions=6).selectExpr(
        f"{title_sql} AS issued_book_name"
    )
    assert_popular_titles_within_bounds(spark, Tables.of(issued_status=loans_df))


def test_audit_sample_is_stratified_and_independent_of_row_order(scattered, source):
    sql = """SELECT issued_id, branch_id
        FROM issued_status LEFT JOIN employees ON emp_id = issued_emp_id"""
    branch_by_loan = dict(query(source, sql).fetchall())
    sizes = Counter(branch_by_loan.values())
    tables = load(scattered, source)
    sample = rows_of(loans.loan_audit_sample(scattered, tables))
    assert len({row[0] for row in sample}) == len(sample)
    assert all(
        branch_by_loan[key] == branch and sizes[branch] == n
        for key, branch, _, n in sample
    )
    assert Counter(row[1] for row in sample) == {
        b: math.ceil(n / 100) for b, n in sizes.items()
    }
    reordered = tables.replacing(
        issued_status=tables.loans.repartition(5, "issued_date")
    )
    assert rows_of(loans.loan_audit_sample(scattered, reordered)) == sample


def test_audit_sample_matches_date_distribution_and_varies_by_seed(spark):
    tables = load(spark, sample_data_path("sf0.1"))
    first, second = (
        loans.loan_audit_sample(spark, tables, seed=seed) for seed in (0, 1)
    )
    cutoffs = ("2022-07-01", "2023-01-01", "2023-07-01", "2024-01-01", "2024-07-01")
    cdf = [avg((col("issued_date") < cutoff).cast("int")) for cutoff in cutoffs]
    assert first.agg(*cdf).first() == pytest.approx(
        tables.loans.agg(*cdf).first(), abs=0.04
    )
    assert first.join(second, "issued_id").count() < 0.05 * first.count()
