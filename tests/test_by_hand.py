"""Test reports against hand-calculated results for a small synthetic library network."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lendlake.jobs import all_jobs
from tests.support import assert_rows, write_dataset, rows_of

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
OCT = date(2024, 10, 1)
JAN_20 = date(2024, 1, 20)
FEB_10 = date(2024, 2, 10)
MONDAY = datetime(2024, 11, 18)
TUESDAY = datetime(2024, 11, 19)


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("network"),
        branch=[("B1",), ("B2",)],
        employees=[
            (f"E{n}", None, None, None, "B2" if n == 3 else "B1") for n in (1, 2, 3, 4)
        ],
        members=[
            ("M1", None, "Old St", date(2024, 1, 15)),
            ("M2", None, None, date(2024, 1, 31)),
            ("M3", None, "Elm", date(2024, 10, 5)),
            ("M4",),
        ],
        books=[
            ("K1", "Odes", "Poetry", Decimal("2.00"), "yes"),
            ("K2", "Odes", "Poetry", Decimal("3.00"), "no"),
            ("K3", "Maps", "Travel"),
            ("K4", "Odes", "Poetry", Decimal("1.00")),
        ],
        # L1-L3 are returned after 41, 10 and 265 days. L4 is still open. L5 is a duplicate scan
        # of L4, returned the day before it was issued. L6 has no issue date.
        issued_status=[
            ("L1", "M1", "Odes", JAN_20, "K1", "E1"),
            ("L2", "M2", "Odes", FEB_10, "K1", "E2"),
            ("L3", "M1", "Maps", FEB_10, "K3", "E3"),
            ("L4", "M3", "odes", OCT, "K2", "E3"),
            ("L5", "M3", "Odes", OCT, "K2", "E1"),
            ("L6", "M1", None, None, "K3", "E1"),
        ],
        return_status=[
            ("R1", "L1", None, date(2024, 3, 1)),
            ("R2", "L1", None, date(2024, 3, 5)),
            ("R3", "L2", None, date(2024, 2, 20)),
            ("R4", "L3", None, date(2024, 11, 1)),
            ("R5", "L5", None, date(2024, 9, 30)),
        ],
        damage_reports=[("L1",), ("L1",)],
        address_changes=[
            (3, TUESDAY, "M1", "New St"),
            (2, TUESDAY, "M1", "Mistyped"),
            (1, MONDAY, "M1", "Old St"),
        ],
        book_changes=[
            (1, TUESDAY, "update", "K1", "Odes", None, Decimal("9.00")),
            (2, TUESDAY, "delete", "K2"),
        ],
        issue_requests=[
            (1, MONDAY, "N1", "M1", None, "K1"),
            (2, TUESDAY, "N2", "M2", None, "K1"),
            (3, TUESDAY, "N3", "M2", None, "K2"),
            (4, TUESDAY, "N4", "M2", None, "K9"),
            (5, MONDAY, "N5", "nobody", None, "K2"),
        ],
    )


EXPECTED_ROWS = {
    "audit_loans": [
        ("L1", "several_returns"),
        ("L4", "before_registration"),
        ("L4", "title_mismatch"),
        ("L5", "before_registration"),
        ("L5", "returned_before_issue"),
        ("L6", "undated"),
    ],
    "double_lent_books": [("L2", "K1", FEB_10, 1), ("L5", "K2", OCT, 1)],
    "duplicate_loans": [("L4", "L5", 2, False)],
    "allocate_copies": [("Odes", "B1", 1, 2), ("Odes", "B2", 1, 1)],
    "top_titles_per_branch": [
        ("B1", 1, "Odes", 3),
        ("B1", 2, "Maps", 1),
        ("B2", 1, "Maps", 1),
        ("B2", 2, "Odes", 1),
    ],
    "monthly_category_trends": [
        ("Poetry", JAN, 1, 1, 1.0, 0, 0),
        ("Poetry", FEB, 1, 1, 0.5, 1, 0),
        ("Travel", FEB, 1, 1, 0.5, 0, 0),
        ("Poetry", OCT, 2, 1, 1.0, 0, 0),
    ],
    "damage_by_category": [
        ("Poetry", True, 1, 1, 1.0),
        ("Poetry", False, 2, 0, 0.0),
        ("Travel", True, 1, 0, 0.0),
    ],
    "book_utilization": [
        ("K1", 2, 41, 41 / 365, FEB_10),
        ("K2", 2, 45, 45 / 365, OCT),
        ("K3", 1, 265, 265 / 365, FEB_10),
        ("K4", 0, 0, 0.0, None),
    ],
    "member_cohort_retention": [
        (JAN, 0, 2, 1, 0.5),
        (JAN, 1, 2, 2, 1.0),
        (OCT, 0, 1, 1, 1.0),
    ],
    "member_activity_levels": [
        ("M1", 2, FEB_10, Decimal("2.00"), 2, "lapsed", 0.5),
        ("M2", 1, FEB_10, Decimal("2.00"), 1, "lapsed", 0.25),
        ("M3", 2, OCT, Decimal("6.00"), 1, "active", 0.5),
        ("M4", 0, None, Decimal("0.00"), 0, "never", 0.0),
    ],
    "member_address_history": [
        ("M1", 1, "Old St", None, TUESDAY, False),
        ("M1", 2, "New St", TUESDAY, None, True),
        ("M2", 1, None, None, None, True),
        ("M3", 1, "Elm", None, None, True),
        ("M4", 1, None, None, None, True),
    ],
    "late_return_fines": [("M1", 2, 2, 11 + 235, Decimal("123.00"))],
    "overdue_list_changes": [("L3", "M1", FEB_10, "cleared"), ("L4", "M3", OCT, "new")],
    "price_at_request": [
        (1, MONDAY, "K1", "catalogue", Decimal("2.00")),
        (2, TUESDAY, "K1", "change", Decimal("9.00")),
        (3, TUESDAY, "K2", "withdrawn", None),
        (4, TUESDAY, "K9", "unknown", None),
        (5, MONDAY, "K2", "catalogue", Decimal("3.00")),
    ],
    "employee_workload": [
        ("E1", "B1", 3, 2, 1, 0.75, 1),
        ("E2", "B1", 1, 1, 1, 0.25, 2),
        ("E4", "B1", 0, 0, 0, 0.0, 3),
        ("E3", "B2", 2, 2, 1, 1.0, 1),
    ],
    "approx_loan_duration_quantiles": [
        ("Poetry", 2, 10, 41, 41),
        ("Travel", 1, 265, 265, 265),
    ],
    # The request from unknown member "nobody" is also rejected, but is not lost revenue.
    "unmet_demand": [("Odes", 3, 1, 3, Decimal("5.00"))],
}

EXPECTED_ROW_SUBSETS = {
    "profile_tables": [
        ("members", "member_address", 4, 2, 2, 6, "Elm", "Old St"),
        ("books", "rental_price", 4, 1, 3, None, "1.00", "3.00"),
        ("issued_status", "issued_date", 6, 1, 3, None, "2024-01-20", "2024-10-01"),
        ("branch", "contact_no", 2, 2, 0, None, None, None),
    ],
    "daily_open_loans": [
        ("B1", date(2024, 2, 19), 0, 0, 2, 0),
        ("B1", date(2024, 2, 20), 0, 1, 1, 1),
        ("B1", OCT, 0, 0, 0, 0),
        ("B2", OCT, 1, 0, 2, 1),
        ("B2", date(2024, 11, 1), 0, 1, 1, 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(spark, network, name):
    assert_rows(all_jobs()[name](spark, network), EXPECTED_ROWS[name])


@pytest.mark.parametrize("name", EXPECTED_ROW_SUBSETS)
def test_large_report_contains_expected_rows(spark, network, name):
    assert set(EXPECTED_ROW_SUBSETS[name]) < set(
        rows_of(all_jobs()[name](spark, network))
    )


def test_return_curve_counts_open_loan_as_at_risk_until_censored(spark, network):
    curves_df = all_jobs()["return_curves"](spark, network, horizons=(30, 50))
    poetry_rows = [("Poetry", 30, 2, 2 / 3), ("Poetry", 50, 0, 2 / 3 * 1 / 2)]
    assert_rows(
        curves_df, [*poetry_rows, ("Travel", 30, 1, 1.0), ("Travel", 50, 1, 1.0)]
    )
