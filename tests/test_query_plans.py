"""Test the physical plan properties that determine how jobs scale to large tables."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, spark_partition_id, when

from lendlake.operators.constraints import foreign_key_violations
from lendlake.operators.joins import join_aggregates, repeated_join, apply_bloom_filter
from lendlake.plans.loading import publish_tables
from lendlake.policy import AS_OF
from lendlake.reports import branches, catalogue, members, overdue, staff
from lendlake.sources import Tables, load
from tests.support import assert_matches_job_sql, rows_of, sample_data_path, settings


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def tables(spark):
    return load(spark, sample_data_path("sf0.001"))


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (staff.loans_by_employee, "EqualTo(issued_emp_id,E101)"),
        (catalogue.books_in_category, "EqualTo(category,Classic)"),
        (members.recent_members, "GreaterThanOrEqual(reg_date,2024-05-19)"),
        (overdue.overdue_members, "LessThan(issued_date,2024-10-16)"),
        (branches.allocate_copies, "GreaterThanOrEqual(issued_date,2024-04-01)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, tables, job, pushed):
    assert pushed in explain_plan(job(spark, tables))


def test_month_filter_is_pushed_down_as_date_range(tables):
    plan = explain_plan(members.find_recent_borrowers(tables, AS_OF))
    assert "GreaterThanOrEqual(issued_date,2024-04-01)" in plan


def test_branch_report_prunes_columns_and_does_not_broadcast_returns(tables):
    plan = explain_plan(branches.performance_figures(tables))
    assert (
        "struct<issued_id:string,issued_book_isbn:string,issued_emp_id:string>" in plan
    )
    assert "ReadSchema: struct<issued_id:string>" in plan
    assert "SortMergeJoin LeftOuter" in plan
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_bucketed_loans_and_returns_join_without_shuffle(spark, odd_source):
    publish_tables(spark, odd_source, namespace="bucketed", loan_buckets=4)
    unreturned_df = overdue.unreturned_books(
        spark, Tables.in_namespace(spark, "bucketed")
    )
    assert "Exchange" not in explain_plan(unreturned_df)
    assert_matches_job_sql(unreturned_df, odd_source, overdue.unreturned_books)


def test_foreign_key_check_scans_loans_once_without_shuffle(tables):
    plan = explain_plan(foreign_key_violations(tables))
    assert "hashpartitioning" not in plan and plan.count("issued_status.parquet") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, tables):
    assert "TakeOrderedAndProject" in explain_plan(staff.top_employees(spark, tables))
    assert "row_number(), 10, Partial" in explain_plan(
        branches.top_titles_per_branch(spark, tables)
    )


def test_join_aggregates_splits_hot_key_under_default_aqe_skew_rules(scattered):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000).cast("string")
    ids_df = scattered.range(0, 40_000, 1, 8)
    df = ids_df.select(nullif(key, lit("1")).alias("key"), F.hash("id"))
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(scattered, skew_conf):
        joined_df = (
            join_aggregates(df, df.groupBy("key").count(), "key").groupBy("key").max()
        )
        assert len(joined_df.collect()) == 501
        assert "skew=true" in explain_plan(joined_df)


def test_repeated_join_distributes_hot_key_and_matches_each_row_once(scattered):
    size = 300_000
    skewed_df = scattered.range(size).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = scattered.range(size).selectExpr("id AS key", "id + 1 AS value")
    with repeated_join(skewed_df, size, "key") as join:
        joined_df = join(lookup_df).filter("value = key + 1")
        stats = rows_of(
            joined_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("id"))
        )
    _, counts, sums = zip(*stats, strict=True)
    assert (sum(counts), sum(sums)) == (size, sum(range(size)))
    assert max(counts) < size / 3


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    scattered,
):
    df = scattered.range(200_000).selectExpr("concat('K', id % 100000) AS key", "id")
    filtered_df = apply_bloom_filter(df, df.filter("id % 10 = 0"), "key")
    assert "BroadcastHashJoin LeftSemi" in explain_plan(filtered_df)
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 20_100
