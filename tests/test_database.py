"""Tests for warehouse jobs: reopening, transactions, period closes, cleaning, erasure, exchange."""

import csv
from collections import defaultdict
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pytest

from lendlake.cli import main
from lendlake.plans import adhoc, closing, database, single_calls
from lendlake.plans.admission import enforce_stored_constraints
from lendlake.plans.cleaning import clean_lending_database
from lendlake.plans.closing import close_period, month_end_close
from lendlake.plans.erasure import erase_lapsed_members
from lendlake.plans.exchange import consolidate_networks, export_csv_delivery
from lendlake.quality.keys import check_foreign_keys
from lendlake.schema import BASE_TABLES
from lendlake.sources import Warehouse, load
from lendlake.sources.rules import ConstraintViolation
from lendlake.statements import load_statement
from tests.desk_model import DeskModel
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_job_sql,
    assert_rows,
    write_dataset,
    query,
    rows_of,
)

LOGS = ("book_changes", "address_changes", "issue_requests", "return_requests")


def test_single_requests_commit_immediately_unless_rejected(
    spark, empty_source, output, capsys
):
    with Warehouse(spark, output, empty_source).release() as txn:
        database.store_base_tables(txn)
    main(["insert_book", output, "--isbn", "K1", "--title", "Odes", "--price", "2.50"])
    assert "inserted" in capsys.readouterr().out
    issue_book = single_calls.issue_book
    return_book = single_calls.return_book
    requests = [
        (single_calls.insert_book, {"isbn": "K1"}, "refused", "yes"),
        (
            issue_book,
            {"issued_id": "L1", "isbn": "K1", "emp_id": "?"},
            "invalid",
            "yes",
        ),
        (issue_book, {"issued_id": "L1", "isbn": "K1"}, "issued", "no"),
        (issue_book, {"issued_id": "L2", "isbn": "K1"}, "unavailable", "no"),
        (return_book, {"return_id": "R1", "issued_id": "L2"}, "unknown_loan", "no"),
        (return_book, {"return_id": "R1", "issued_id": "L1"}, "returned", "yes"),
    ]
    for job, kwargs, outcome, status in requests:
        assert rows_of(job(spark, output, **kwargs), "outcome") == [(outcome,)]
        assert rows_of(load(spark, output).books, "status") == [(status,)]
    assert Warehouse(spark, output).version == 4
    assert rows_of(load(spark, output).returns, "issued_id") == [("L1",)]


def expected_closing_figures(
    base_dir: Path, tables: dict, days: list[date]
) -> list[tuple]:
    metrics, start = [], datetime.min
    branch_by_emp = {row[0]: row[4] for row in tables["employees"]}
    for day in days:
        end = datetime.combine(day, time())
        logs = {
            name: [row for row in tables[name] if start <= row[1] < end]
            for name in LOGS
        }
        opening_path = write_dataset(base_dir / f"{day} opening", **tables | logs)
        books = query(
            opening_path, load_statement("plans/merge_book_changes")
        ).fetchall()
        merged_path = write_dataset(
            base_dir / f"{day} edited", **tables | logs | {"books": books}
        )
        model = DeskModel(merged_path, ["issue", "return"])
        loan_offset = len(tables["issued_status"])
        return_offset = len(tables["return_status"])
        loans, returns = list(model.loans.values()), list(model.returns.values())
        tables |= {
            "books": model.books.values(),
            "issued_status": loans,
            "return_status": returns,
        }

        totals = defaultdict(lambda: [0, 0, Decimal(0), 0, Decimal(0)])
        returned_ids = {row["issued_id"] for row in returns}
        for index, loan in enumerate(loans):
            branch_totals = totals[branch_by_emp.get(loan["issued_emp_id"])]
            age = day - (loan["issued_date"] or day)
            if index >= loan_offset:
                branch_totals[0] += 1
                branch_totals[2] += (
                    model.books[loan["issued_book_isbn"]]["rental_price"] or 0
                )
            if loan["issued_id"] not in returned_ids and age.days > 30:
                branch_totals[3] += 1
                branch_totals[4] += Decimal("0.50") * age.days
        for row in returns[return_offset:]:
            totals[branch_by_emp.get(model.loans[row["issued_id"]]["issued_emp_id"])][
                1
            ] += 1
        metrics += [
            (day, branch, *branch_totals) for branch, branch_totals in totals.items()
        ]
        start = end
    return metrics


def test_period_closes_are_incremental_and_resume_after_interruption(
    spark, odd_source, tmp_path, output, stop_before_release
):
    days = [date(2024, 11, 19), date(2024, 12, 1), date(2025, 1, 1)]
    stop_before_release(2)
    with pytest.raises(InterruptedError):
        month_end_close(spark, odd_source, output, days=days)
    metrics = month_end_close(spark, odd_source, output, days=days)
    assert_rows(
        metrics,
        expected_closing_figures(tmp_path, generate_edge_case_tables(seed=1), days),
    )
    assert Warehouse(spark, output).version == 3
    with pytest.raises(ValueError, match="already closed"):
        close_period(spark, odd_source, output=output, as_of=date(2024, 12, 15))


def test_period_close_rescans_returned_loans_only_after_external_write(
    spark, tmp_path, output, monkeypatch
):
    source = write_dataset(
        tmp_path / "source",
        issued_status=[(f"L{n}", None, None, date(2024, 10, 1)) for n in range(20)],
        return_status=[(f"R{n}", f"L{n}") for n in range(3, 20)],
        return_requests=[(1, datetime(2024, 12, 1, 12), "R0", "L0")],
    )
    original, scanned_counts = closing.open_loans, []

    def spy_open_loans(tables):
        scanned_counts.append((tables.loans.count(), tables.returns.count()))
        return original(tables)

    monkeypatch.setattr(closing, "open_loans", spy_open_loans)
    month_end_close(spark, source, output, days=[date(2024, 12, 1), date(2024, 12, 2)])
    with Warehouse.reopen(spark, output).release() as txn:
        txn.replace("return_status", txn.tables.returns.filter("issued_id <> 'L9'"))
    metrics = close_period(spark, source, output=output, as_of=date(2024, 12, 3))
    assert [overdue for _, overdue in rows_of(metrics, "as_of", "overdue_loans")] == [
        3,
        2,
        3,
    ]
    assert scanned_counts == [(20, 17), (3, 1), (20, 17)]


def test_cleaning_resolves_orphans_without_data_loss(spark, odd_source, output):
    for _ in range(2):
        clean_lending_database(spark, odd_source, output)
    assert check_foreign_keys(spark, output).isEmpty()
    warehouse = Warehouse(spark, output)
    assert warehouse.version == 1
    for name, schema in BASE_TABLES.items():
        audit_tables = [
            f"{name}_orphans",
            *["merged_loans"] * (name == "issued_status"),
        ]
        tables = map(warehouse.read, [name, *filter(warehouse.has, audit_tables)])
        keys = sorted(key for df in tables for key in rows_of(df, schema.names[0]))
        assert keys == rows_of(load(spark, odd_source)[name], schema.names[0])


def test_stored_constraints_apply_to_all_writers(
    spark, odd_source, output, stop_before_release
):
    stop_before_release(3)
    with pytest.raises(InterruptedError):
        enforce_stored_constraints(spark, odd_source, output)
    rejected_df = enforce_stored_constraints(spark, odd_source, output)
    assert_matches_job_sql(rejected_df, odd_source, enforce_stored_constraints)
    warehouse = Warehouse.reopen(spark, output)
    with pytest.raises(
        ConstraintViolation, match="primary key"
    ), warehouse.release() as txn:
        txn.append("branch", txn.tables.branch)
    with pytest.raises(
        ConstraintViolation, match="fk_branch_id"
    ), warehouse.release() as txn:
        txn.replace("branch", txn.tables.branch.filter("branch_id <> 'B0'"))
    assert Warehouse(spark, output).version == 4


def test_erasure_unlinks_loans_and_requires_new_output_path(spark, tmp_path, output):
    old_date = date(2020, 1, 1)
    noon = datetime(2024, 11, 15, 12)
    source = write_dataset(
        tmp_path / "source",
        members=[
            (key, "Name", "Street", old_date)
            for key in ("gone", "borrowing", "calling")
        ],
        issued_status=[
            ("L1", "gone", None, old_date),
            ("L2", "borrowing", None, old_date),
        ],
        return_status=[("R1", "L1"), ("R2", "L1")],
        address_changes=[(1, noon, "gone", "Lane")] * 2
        + [(2, noon, "calling", "Lane")],
        issue_requests=[(1, noon, None, "calling")],
    )
    for _ in range(2):
        assert rows_of(erase_lapsed_members(spark, source, output)) == [("gone", 1, 2)]
    stored_tables = load(spark, output)
    assert rows_of(stored_tables.loans, "issued_member_id") == [(None,), ("borrowing",)]
    assert rows_of(stored_tables["address_changes"], "seq") == [(2,)]
    assert erase_lapsed_members(spark, output).isEmpty()
    adhoc.add_column(spark, source, str(tmp_path / "used"))
    with pytest.raises(ValueError, match="older versions"):
        erase_lapsed_members(spark, source, str(tmp_path / "used"))


def test_consolidate_networks_is_idempotent(spark, odd_source, output):
    first = consolidate_networks(spark, odd_source, output)
    rerun = consolidate_networks(spark, output)
    assert rows_of(rerun, "table_name", "row_count") == rows_of(
        first, "table_name", "row_count"
    )
    assert set(rows_of(rerun, "added")) == {(0,), (None,)}
    assert set(rows_of(check_foreign_keys(spark, output))) <= set(
        rows_of(check_foreign_keys(spark, odd_source))
    )


def test_csv_export_writes_header_per_file_and_preserves_line_breaks(
    spark, tmp_path, output
):
    # Synthetic addresses covering every CSV special character.
    addresses = ['a\r\n"b",\\', "", "NULL"] * 2
    branches = [(f'B"{n}', None, address, "+1") for n, address in enumerate(addresses)]
    source = write_dataset(tmp_path / "source", branch=branches)
    records = export_csv_delivery(spark, source, output, file_records=4)
    assert_matches_job_sql(records, source, export_csv_delivery)
    actual = []
    for file in Path(output, "table_name=branch").glob("part-*"):
        with file.open(newline="", encoding="utf-8") as handle:
            header, *rows = csv.reader(handle)
        assert header == BASE_TABLES["branch"].names and len(rows) <= 4
        actual += rows
    assert sorted(actual) == [
        [key, "NULL", address, phone] for key, _, address, phone in branches
    ]
    with pytest.raises(FileExistsError):
        export_csv_delivery(spark, source, output)
