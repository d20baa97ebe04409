"""Tests that batch processing of issue and return requests matches sequential processing."""

from datetime import datetime

import pytest

from lendlake.plans.desk import issue_books, replay_circulation, return_books
from lendlake.sources import Warehouse
from tests.desk_model import DeskModel
from tests.odd_rows import generate_edge_case_tables
from tests.support import add_file, write_dataset, rows_of

NOON = datetime(2024, 11, 15, 12)

parametrize_desk_jobs = pytest.mark.parametrize(
    ("job", "kinds"),
    [
        (issue_books, ["issue"]),
        (return_books, ["return"]),
        (replay_circulation, ["issue", "return"]),
    ],
)


@parametrize_desk_jobs
def test_requests_apply_exactly_once_across_restarts_and_incremental_runs(
    spark, tmp_path, output, stop_before_release, job, kinds
):
    tables = generate_edge_case_tables(seed=2)
    logs = {name: tables[name] for name in ("issue_requests", "return_requests")}
    first_batch = {
        name: [row for row in rows if row[0] < 150] for name, rows in logs.items()
    }
    source = write_dataset(tmp_path / "source", **(tables | first_batch))
    stop_before_release(1)
    with pytest.raises(InterruptedError):
        job(spark, source, output)
    job(spark, source, output)
    for name, rows in logs.items():
        add_file(source, name, rows)
    job(spark, source, output)
    DeskModel(source, kinds).assert_stored_in(Warehouse(spark, output))


def test_replay_handles_thousands_of_loan_cycles_for_one_book(
    scattered, tmp_path, output
):
    cycles = range(3000)
    source = write_dataset(
        tmp_path / "source",
        books=[{"isbn": "K", "status": "yes"}],
        issue_requests=[(2 * n, NOON, f"L{n}", None, None, "K") for n in cycles],
        return_requests=[
            (2 * n + 1, NOON, f"R{n}", f"L{n}") for n in cycles if n != 2500
        ],
    )
    outcomes = replay_circulation(scattered, source, output)
    expected_counts = {
        "issued": 2501,
        "returned": 2500,
        "unavailable": 499,
        "unknown_loan": 499,
    }
    assert dict(rows_of(outcomes.groupBy("outcome").count())) == expected_counts
    DeskModel(source, ["issue", "return"]).assert_stored_in(
        Warehouse(scattered, output)
    )


def test_invalid_request_leaves_book_available(spark, tmp_path):
    source = write_dataset(
        tmp_path,
        members=[("M1",)],
        books=[{"isbn": "K1", "status": "yes"}],
        issue_requests=[
            (1, NOON, "L1", "M9", None, "K1"),
            (2, NOON, "L1", "M1", None, "K1"),
            (3, NOON, "L2", "M1", None, "K1"),
            (4, NOON, "L3", "M9", None, "K1"),
        ],
    )
    _, outcomes, messages = zip(
        *rows_of(issue_books(spark, source), "seq", "outcome", "message")
    )
    assert outcomes == ("invalid", "invalid", "issued", "unavailable")
    assert all("K1" in message for message in messages)
