"""Tests for inserts, updates, deletes, schema changes and constraint enforcement."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from lendlake.operators import changes, constraints
from lendlake.plans import adhoc, edits
from lendlake.plans.merges import merge_book_changes
from lendlake.quality import keys
from lendlake.session import literal_rows
from lendlake.sources import Warehouse
from lendlake.sources.rules import ConstraintViolation
from tests.support import write_dataset, rows_of

NOON = datetime(2024, 11, 15, 12)


@pytest.fixture
def table(spark):
    rows = [("a", 1, 2), ("b", None, 4), ("c", 5, None)]
    return literal_rows(spark, rows, "k string, x int, y int")


@pytest.fixture
def source(tmp_path):
    return write_dataset(
        tmp_path / "source",
        books=[
            ("K1", "Lent", None, Decimal("1.00")),
            ("K2", "Idle", None, Decimal("20.00")),
        ],
        issued_status=[
            ("L1", None, None, date(2020, 1, 1), "K1"),
            ("L2", "nobody", None, date(2020, 1, 1), "K1"),
            ("L3", None, None, None, None),
        ],
        return_status=[("R1", "L1"), ("R2", "lost")],
        damage_reports=[("L1",), ("L1",)],
        book_changes=[
            (1, NOON, "insert", "K1"),
            (2, NOON, "insert", "K3", "First"),
            (2, NOON, "insert", "K3", "First"),
            (3, NOON, "insert", "K3", "Second"),
            (4, NOON, "insert", None),
            (5, NOON, "insert", "x" * 51),
            (6, NOON, "upsert", "K2"),
        ],
    )


def test_inserts_by_position_and_by_name(spark, table):
    full_df = literal_rows(spark, [("d", "7", 8)], "y string, k string, x long")
    partial_df = literal_rows(spark, [(9, "e")], "y int, k string")
    assert rows_of(changes.insert_rows(table, full_df))[-1] == ("d", 7, 8)
    assert rows_of(changes.insert_named_columns(table, partial_df))[-1] == (
        "e",
        None,
        9,
    )
    with pytest.raises(ValueError, match="expected 3 values"):
        changes.insert_rows(table, partial_df)
    with pytest.raises(ValueError, match="no column z"):
        changes.insert_named_columns(table, partial_df.withColumnRenamed("y", "z"))


def test_update_by_key_can_set_null(spark, table):
    updates = literal_rows(
        spark, [("a", None), ("b", 3), ("z", 0), (None, 0)], "k string, x int"
    )
    updated = changes.update_by_key(table, "k", updates)
    assert rows_of(updated) == [("a", None, 2), ("b", 3, 4), ("c", 5, None)]


def test_update_assignments_use_original_values(table):
    swapped = changes.update_where(table, col("x") > 0, {"x": col("y"), "y": col("x")})
    assert rows_of(swapped) == [("a", 2, 1), ("b", None, 4), ("c", None, 5)]


def test_delete_keeps_rows_where_predicate_is_null(table):
    assert rows_of(changes.delete_where(table, col("x") > 1), "k") == [("a",), ("b",)]


def test_add_column_defaults_to_null_and_backfill_replaces_nulls(table):
    extended_df = changes.add_column(table, "z", "date")
    assert rows_of(extended_df, "z") == [(None,)] * 3
    assert rows_of(changes.backfill_nulls(extended_df, "x", 0), "x") == [
        (0,),
        (1,),
        (5,),
    ]
    with pytest.raises(ValueError, match="already has"):
        changes.add_column(table, "X", "int")


def test_only_required_column_rejects_null(table):
    altered_df, violations = constraints.alter_column_required(table, "x", 1)
    assert dict(altered_df.dtypes)["x"] == "string"
    assert rows_of(violations) == [("x", "b", "missing", None)]
    assert constraints.alter_column_nullable(table, "x", 1)[1].isEmpty()
    assert constraints.alter_column_nullable(table, "x", 0)[1].count() == 2


@pytest.mark.parametrize(
    "check",
    [keys.check_column_limits, keys.check_primary_keys, keys.check_foreign_keys],
)
def test_strict_checks_fail_on_any_violation(spark, odd_source, empty_source, check):
    assert check(spark, empty_source, strict=True).isEmpty()
    with pytest.raises(ConstraintViolation):
        check(spark, odd_source, strict=True)


@pytest.mark.parametrize(
    ("job", "options", "rule"),
    [
        (adhoc.delete_where, {"where": "isbn = 'K1'"}, "fk_issued_book_isbn"),
        (
            adhoc.update_where,
            {"where": "true", "assign": {"isbn": "'K1'"}},
            "primary key",
        ),
        (
            adhoc.update_where,
            {"where": "isbn = 'K2'", "assign": {"isbn": "repeat('x', 51)"}},
            "column limits",
        ),
    ],
)
def test_constraint_violation_blocks_commit(spark, source, output, job, options, rule):
    with pytest.raises(ConstraintViolation, match=rule):
        job(spark, source, output, table="books", **options)
    assert Warehouse(spark, output).version == 0


def test_insert_ignores_existing_orphans_but_rejects_new_ones(spark, source, output):
    warehouse = Warehouse(spark, output, source)

    def insert_loan(issued_id: str, isbn: str):
        loan = literal_rows(
            spark, [(issued_id, isbn)], "issued_id string, issued_book_isbn string"
        )
        return adhoc.insert_named_columns(warehouse, "issued_status", loan)

    assert insert_loan("L4", "K2").count() == 4
    with pytest.raises(ConstraintViolation, match="K9"):
        insert_loan("L5", "K9")


def test_update_by_key_rejects_duplicate_keys(spark, source, output):
    duplicates_df = literal_rows(
        spark, [("K1", "a"), ("K1", "b")], "isbn string, status string"
    )
    with pytest.raises(ConstraintViolation, match="one update per key"):
        adhoc.update_by_key(Warehouse(spark, output, source), "books", duplicates_df)


def test_column_type_changes_only_if_all_values_fit(spark, source, output):
    def alter_price_type(max_length: int) -> str:
        adhoc.alter_column_required(
            spark,
            source,
            output,
            table="books",
            column="rental_price",
            max_length=max_length,
        )
        return dict(Warehouse(spark, output, source).read("books").dtypes)[
            "rental_price"
        ]

    assert alter_price_type(4) == "decimal(10,2)"
    assert alter_price_type(5) == "string"


def test_rejected_inserts_are_stored_with_reason(spark, source, output):
    books = edits.insert_books(spark, source, output)
    assert rows_of(books, "book_title") == [("First",), ("Idle",), ("Lent",)]
    assert rows_of(
        Warehouse(spark, output).read("refused_inserts"), "seq", "reason"
    ) == [
        (1, "isbn_in_catalogue"),
        (3, "isbn_inserted_earlier"),
        (4, "missing_isbn"),
        (5, "isbn_too_long"),
    ]


def test_invalid_book_changes_are_quarantined(spark, source, output):
    merge_book_changes(spark, source, output)
    warehouse = Warehouse(spark, output)
    assert "action" not in warehouse.read("books").columns
    assert rows_of(warehouse.read("book_changes_quarantine"), "seq", "reason") == [
        (4, "missing_isbn"),
        (5, "isbn_too_long"),
        (6, "unknown_op"),
    ]


@pytest.mark.parametrize(
    ("issued_id", "deleted", "refused"), [("L1", 0, 1), ("L2", 1, 0), ("lost", 0, 0)]
)
def test_delete_loan_records_outcome_counts(
    spark, source, output, issued_id, deleted, refused
):
    assert (
        edits.delete_loan(spark, source, output, issued_id=issued_id).count()
        == 3 - deleted
    )
    assert rows_of(Warehouse(spark, output).read("loan_deletions")) == [
        (deleted, refused)
    ]


def test_repeated_delete_does_not_rewrite_loan_files(spark, source, output):
    first, rerun = (
        edits.delete_loan(spark, source, output, issued_id="L2") for _ in range(2)
    )
    assert set(rerun.inputFiles()) == set(first.inputFiles())
    assert rows_of(Warehouse(spark, output).read("loan_deletions")) == [(0, 0)]


def test_grading_keeps_existing_grades_unless_damage_is_reported(spark, source, output):
    adhoc.add_column(spark, source, output)
    adhoc.backfill_nulls(
        spark,
        source,
        output,
        table="return_status",
        column="book_quality",
        value="Worn",
    )
    graded = edits.grade_returns(spark, source, output)
    assert rows_of(graded, "return_id", "book_quality") == [
        ("R1", "Damaged"),
        ("R2", "Worn"),
    ]
