"""Test reports against hand-calculated results for a small synthetic dataset."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from lendlake.quality.keys import check_foreign_keys
from lendlake.reports import branches, catalogue, members, overdue, staff
from lendlake.sources import load
from tests.support import write_dataset, rows_of

TODAY = date(2030, 11, 15)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("example"),
        branch=[("B1", "E1"), ("B2", "E1"), ("B3", "E9")],
        employees=[
            ("E1", "Ari", None, None, "B1"),
            ("E2", "Bo", None, None, "B1"),
            ("E3", "Bo", None, None, "B1"),
            ("E4", "Cy", None, None, "B2"),
            ("E5", "Di", None, None, "B3"),
        ],
        members=[
            ("M1", "One", None, date(2030, 5, 19)),
            ("M2", "Two", None, date(2030, 5, 18)),
            ("M3", "Three", None, date(2029, 1, 1)),
            ("M4", "Four", None, None),
        ],
        books=[
            ("K1", "Salt, Sand", "Classic", D("7.00"), "yes"),
            ("K2", "Twin", "Classic", D("7.50"), "no"),
            ("K3", "Twin", "Poetry", D("2.50"), "yes"),
            ("K4", "Unread", "Poetry", None, None),
        ],
        issued_status=[
            ("L1", "M1", "Salt, Sand", date(2030, 10, 16), "K1", "E2"),
            ("L2", "M1", "Twin", date(2030, 10, 15), "K2", "E3"),
            ("L3", "M2", "Twin", date(2030, 4, 1), "K3", "E4"),
            ("L4", "M3", None, date(2030, 3, 31), "K1", "E4"),
            ("L5", "M1", "Twin", date(2030, 11, 1), "K3", "E1"),
        ],
        return_status=[("R1", "L3"), ("R2", "L3"), ("R3", "L0"), ("R4", "L5")],
    )


def test_branch_performance_double_counts_loan_with_duplicate_returns(spark, source):
    assert rows_of(branches.branch_performance(spark, source)) == [
        ("B1", 3, 1, D("17.00")),
        ("B2", 3, 2, D("12.00")),
    ]


def test_rollup_counts_each_loan_once(spark, source):
    total_df = branches.branch_month_rollup(spark, source).filter("level = 'total'")
    assert rows_of(total_df) == [("total", None, None, 5, 2, 3, D("26.50"))]


def test_loans_per_employee_and_member(spark, source):
    employee_loans_df = staff.loans_by_employee(spark, source, emp_id="E4")
    assert rows_of(employee_loans_df, "issued_id") == [("L3",), ("L4",)]
    assert rows_of(staff.employees_with_multiple_loans(spark, source)) == [("E4", 2)]
    assert rows_of(members.members_with_multiple_loans(spark, source)) == [("M1", 3)]


def test_top_employees_groups_by_name_and_branch_and_breaks_ties_by_name(spark, source):
    top_rows = staff.top_employees(spark, source, count=2).collect()
    assert list(map(tuple, top_rows)) == [("Bo", "B1", 2), ("Cy", "B2", 2)]


def test_excludes_employees_with_unknown_manager(spark, source):
    employee_managers_df = staff.employee_branch_managers(spark, source)
    assert rows_of(employee_managers_df, "emp_id", "manager") == [
        (f"E{n}", "Ari") for n in range(1, 5)
    ]


def test_catalogue_reports(spark, source):
    summary_df = catalogue.book_issue_summary(spark, source)
    assert rows_of(summary_df, "isbn", "issued_count") == [
        ("K1", 2),
        ("K2", 1),
        ("K3", 2),
    ]
    assert rows_of(catalogue.books_in_category(spark, source), "isbn") == [
        ("K1",),
        ("K2",),
    ]
    assert rows_of(catalogue.expensive_books(spark, source), "isbn") == [("K2",)]


def test_category_rental_income_differs_from_loan_revenue(spark, source):
    rental_income_df = catalogue.category_rental_income(spark, source)
    loan_revenue_df = catalogue.category_loan_revenue(spark, source)
    assert rows_of(rental_income_df) == [("Classic", D("29.00")), ("Poetry", D("5.00"))]
    assert rows_of(loan_revenue_df) == [
        ("Classic", 3, D("21.50")),
        ("Poetry", 2, D("5.00")),
    ]


def test_180_day_old_registration_is_recent_only_at_midnight(spark, source):
    assert rows_of(members.recent_members(spark, source, as_of=TODAY), "member_id") == [
        ("M1",)
    ]
    assert members.recent_members(
        spark, source, as_of=datetime(2030, 11, 15, 12)
    ).isEmpty()


def test_active_members_counts_month_boundaries_not_elapsed_months(spark, source):
    active_df = members.active_members(spark, source, as_of=TODAY)
    assert rows_of(active_df) == [("M1", "One"), ("M2", "Two")]


def test_loan_is_overdue_from_day_31(spark, source):
    overdue_df = overdue.overdue_members(spark, source, as_of=TODAY)
    past_due_df = overdue.overdue_past_due(spark, source, as_of=TODAY)
    assert rows_of(overdue.unreturned_books(spark, source)) == [
        (None,),
        ("Salt, Sand",),
        ("Twin",),
    ]
    assert rows_of(overdue_df, "issued_member_id", "days_overdue") == [
        ("M1", 31),
        ("M3", 229),
    ]
    assert rows_of(past_due_df, "issued_member_id", "days_past_due") == [
        ("M1", 1),
        ("M3", 199),
    ]


def test_member_fines_use_loan_age_and_statement_uses_days_past_due(spark, source):
    fines_df = overdue.member_fines(spark, source, as_of=TODAY)
    statement_df = overdue.member_fine_statement(spark, source, as_of=TODAY)
    assert rows_of(fines_df) == [("M1", 1, D("15.50")), ("M3", 0, D("114.50"))]
    assert rows_of(statement_df) == [("M1", 1, D("0.50"), 3), ("M3", 1, D("99.50"), 1)]


def test_fines_accrue_after_loan_details_snapshot(spark, source):
    details_df = overdue.overdue_loan_details(spark, source, as_of=TODAY)
    accrued_fines_df = overdue.fines_per_member(details_df, date(2030, 11, 25))
    assert rows_of(accrued_fines_df, "total_fine") == [(D("20.50"),), (D("119.50"),)]


def test_loan_period_and_fine_rate_are_configurable(spark, source):
    aging_df = overdue.overdue_aging(
        spark, source, as_of=TODAY, loan_days=14, rate=D("2")
    )
    assert rows_of(aging_df) == [
        ("B1", 15, 2, 1, D("66.00")),
        ("B2", 181, 1, 1, D("430.00")),
    ]


def test_foreign_key_check_detects_orphan_return(spark, source):
    assert rows_of(check_foreign_keys(spark, source)) == [
        ("fk_issued_status", "R3", "L0")
    ]


def test_reports_accept_dataframes(spark, source):
    tables = load(spark, source)
    tables_without_returns = tables.replacing(return_status=tables.returns.limit(0))
    assert overdue.unreturned_books(spark, tables_without_returns).count() == 5
