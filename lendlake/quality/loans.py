"""Checks for loans that satisfy key constraints but violate business rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when

from lendlake.functions.dates import to_calendar_date
from lendlake.operators.joins import join_aggregates
from lendlake.operators.loans import with_book, with_member, with_returns
from lendlake.operators.scans import OrderedGroups, sum_before
from lendlake.policy import AS_OF
from lendlake.sources import Source, load
from lendlake.sources.scratch import materialize


def audit_loans(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Check loan dates, titles and returns for consistency, and return one row per violation."""
    tables = load(spark, source)
    issued_date = col("issued_date")
    rules = {
        "undated": issued_date.isNull(),
        "future_issue": issued_date > to_calendar_date(as_of),
        "before_registration": issued_date < col("reg_date"),
        "title_mismatch": col("issued_book_name") != col("book_title"),
        "returned_before_issue": col("return_date") < issued_date,
        "several_returns": col("return_count") > 1,
    }
    # Compare titles first so that the title columns are shuffled only once.
    loans = with_book(tables.loans, tables.books, "book_title", how="left")
    loans = loans.withColumn("title_mismatch", rules["title_mismatch"])
    rules["title_mismatch"] = col("title_mismatch")
    loans = with_returns(
        with_member(loans, tables.members, "reg_date", how="left"), tables.returns
    )
    findings = array(*(when(is_violated, name) for name, is_violated in rules.items()))
    return loans.select("issued_id", explode(findings).alias("finding")).dropna(
        subset="finding"
    )


def double_lent_books(spark: SparkSession, source: Source) -> DataFrame:
    """Find loans issued while earlier loans of the same copy were open, with the overlap count.

    A loan is open until its first dated return, indefinitely if it has no return, and never if all
    its returns are undated. Each loan emits +1 when it starts and -1 when it ends, so a running sum
    per copy avoids a self-join against all earlier loans.
    """
    tables = load(spark, source)
    start = col("issued_date")
    end = col("return_date")
    loans = with_book(
        tables.loans.filter(start.isNotNull()), tables.books, how="left_semi"
    )
    start_delta = when((col("return_count") == 0) | (end > start), 1).otherwise(0)
    start_event = struct(start.alias("day"), "issued_id", start_delta.alias("step"))
    # End events have a null id, so they sort before start events on the same day.
    end_event = struct(
        end.alias("day"),
        lit(None).cast("string").alias("issued_id"),
        lit(-1).alias("step"),
    )
    events = with_returns(loans, tables.returns).select(
        col("issued_book_isbn").alias("isbn"),
        inline(
            when(end > start, array(start_event, end_event)).otherwise(
                array(start_event)
            )
        ),
    )
    return (
        OrderedGroups.of(events, ["isbn"], ["day", "issued_id"])
        .scan(still_out=sum_before(col("step")))
        .filter(col("issued_id").isNotNull() & (col("still_out") > 0))
        .select("issued_id", "isbn", col("day").alias("issued_date"), "still_out")
    )


def duplicate_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate loans by member, book and issue date, each with the surviving loan's id.

    Loans with a return are preferred as the survivor; ties go to the lowest id.
    """
    tables = load(spark, source)
    dedup_keys = ["issued_member_id", "issued_book_isbn", "issued_date"]
    loans = tables.loans.dropna(subset=dedup_keys).select("issued_id", *dedup_keys)
    group_sizes = loans.groupBy(*dedup_keys).agg(count("*").alias("group_size"))
    duplicates = materialize(
        join_aggregates(loans, group_sizes.filter(col("group_size") > 1), dedup_keys)
    )
    # Duplicates are usually few enough to semi-join the returns against them without a shuffle.
    matched_returns = join_aggregates(
        tables.returns, duplicates, "issued_id", "left_semi"
    )
    candidates = materialize(
        with_returns(duplicates, matched_returns).withColumn(
            "has_return", col("return_count") > 0
        )
    )
    survivor_id = F.min(struct(~col("has_return"), "issued_id"))["issued_id"]
    return (
        join_aggregates(
            candidates,
            candidates.groupBy(*dedup_keys).agg(survivor_id.alias("kept_id")),
            dedup_keys,
        )
        .filter(col("issued_id") != col("kept_id"))
        .select("issued_id", "kept_id", "group_size", "has_return")
    )
