"""Test that interrupted or rerun jobs neither lose nor duplicate data."""

from datetime import date

import pytest

from lendlake.operators.constraints import foreign_key_violations
from lendlake.plans import edits, merges, repairs, upkeep
from lendlake.reports.catalogue import issue_counts
from lendlake.sources import Warehouse, load
from tests.support import assert_matches_job_sql, rows_of


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (edits.insert_books, "books"),
        (edits.update_member_addresses, "members"),
        (edits.write_off_old_loans, "issued_status"),
        (merges.merge_book_changes, "books"),
        (upkeep.sync_book_status, "books"),
        (upkeep.fill_return_details, "return_status"),
        (repairs.repair_loan_references, "issued_status"),
        (repairs.standardize_catalogue, "books"),
        (repairs.merge_duplicate_loans, "return_status"),
    ],
)
def test_edit_is_idempotent_and_adds_no_foreign_key_violations(
    spark, odd_source, output, job, table
):
    before = load(spark, odd_source)
    job(spark, odd_source, output)
    after = load(spark, output)
    job(spark, odd_source, output)
    assert after[table].dtypes == before[table].dtypes
    assert (
        rows_of(before[table])
        != rows_of(after[table])
        == rows_of(load(spark, output)[table])
    )
    assert set(rows_of(foreign_key_violations(after))) <= set(
        rows_of(foreign_key_violations(before))
    )


def test_archiving_does_not_lose_or_duplicate_rows_after_restart(
    spark, odd_source, output, stop_before_release
):
    upkeep.archive_closed_loans(spark, odd_source, output, before=date(2022, 6, 1))
    stop_before_release(2)
    with pytest.raises(InterruptedError):
        upkeep.archive_closed_loans(spark, odd_source, output)
    for _ in range(2):
        counts_df = upkeep.archive_closed_loans(spark, odd_source, output)
    assert_matches_job_sql(counts_df, odd_source, upkeep.archive_closed_loans)
    inputs = load(spark, odd_source)
    stored = load(spark, output)
    for name in ("issued_status", "return_status"):
        assert rows_of(stored[name].union(stored[f"{name}_archive"])) == rows_of(
            inputs[name]
        )


def test_book_summary_merges_each_batch_once(
    spark, odd_source, output, stop_before_release
):
    tables = load(spark, odd_source)

    def merge_batch(batch_id: int):
        loans_df = tables.loans.filter(f"length(issued_id) = {batch_id}")
        return merges.merge_loan_batch(
            Warehouse(spark, output), batch_id, loans_df, tables.books
        )

    merge_batch(5)
    stop_before_release(2)
    with pytest.raises(InterruptedError):
        merge_batch(3)
    for batch_id in (3, 5, 4, 3):
        summary_df = merge_batch(batch_id)
    assert rows_of(summary_df.drop("last_batch")) == rows_of(issue_counts(tables))
