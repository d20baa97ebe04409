"""Downstream jobs can read upstream output, and preserve its data and constraints."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendlake.jobs import all_jobs
from lendlake.plans import adhoc, edits, repairs
from lendlake.plans.loading import publish_tables
from lendlake.reports.catalogue import expensive_books
from lendlake.reports.overdue import member_fines, overdue_loan_details
from lendlake.schema import BASE_TABLES, PRIMARY_KEYS
from lendlake.session import in_parallel, literal_rows
from lendlake.sources import Warehouse, load
from lendlake.sources.rules import ConstraintViolation
from lendlake.streaming.loans import stream_branch_performance, stream_overdue_alerts
from tests.odd_rows import generate_edge_case_tables
from tests.support import add_file, assert_matches_job_sql, write_dataset, rows_of

EDITING_JOBS = (
    *(
        "insert_books",
        "update_member_addresses",
        "grade_returns",
        "write_off_old_loans",
    ),
    *(
        "add_column",
        "backfill_nulls",
        "update_where",
        "delete_where",
        "replay_circulation",
    ),
    *(
        "merge_book_changes",
        "merge_member_delivery",
        "sync_book_status",
        "fill_return_details",
    ),
    *("archive_closed_loans", "standardize_catalogue", "stream_address_upserts"),
    *("clean_lending_database", "erase_lapsed_members", "consolidate_networks"),
)
TIMESTAMP = datetime(2020, 2, 2)


@pytest.fixture
def three_files(tmp_path):
    source = write_dataset(
        tmp_path / "source", books=[("K1", "Odes")], return_status=[("R1", "L11")]
    )
    for file_index in range(3):
        add_file(
            source,
            "issued_status",
            [(f"L{file_index}{row_index}", "M1") for row_index in range(4)],
        )
    return source


def test_editing_jobs_preserve_extra_columns(spark, tmp_path):
    source = write_dataset(tmp_path / "source", **generate_edge_case_tables(seed=2))
    for name in BASE_TABLES:
        (file,) = Path(source, f"{name}.parquet").iterdir()
        arrow_table = pq.read_table(file)
        pq.write_table(
            arrow_table.append_column(
                "stamp", pa.array([TIMESTAMP] * len(arrow_table))
            ),
            file,
        )
    source_tables = load(spark, source)
    original_keys = {
        name: set(rows_of(source_tables[name], key))
        for name, key in PRIMARY_KEYS.items()
    }

    def assert_column_preserved(job: str) -> None:
        all_jobs()[job](spark, source, str(tmp_path / job))
        warehouse = Warehouse(spark, str(tmp_path / job))
        for name in filter(warehouse.has, BASE_TABLES):
            table_df = warehouse.read(name).drop("book_quality")
            assert table_df.columns == [*BASE_TABLES[name].names, "stamp"], job
            for key, stamp in rows_of(table_df, PRIMARY_KEYS[name], "stamp"):
                assert stamp == (
                    TIMESTAMP if (key,) in original_keys[name] else None
                ), job

    in_parallel(spark, [partial(assert_column_preserved, job) for job in EDITING_JOBS])
    profile_df = all_jobs()["profile_tables"](spark, str(tmp_path / "grade_returns"))
    assert set(rows_of(profile_df.filter("column_name = 'stamp'"), "max_value")) == {
        (str(TIMESTAMP),)
    }


def test_stored_reports_and_tables_are_readable_by_path(spark, odd_source, output):
    report_df = expensive_books(spark, odd_source, output)
    publish_tables(spark, odd_source, output)
    overdue_loan_details(spark, output, output)
    assert rows_of(adhoc.scan_table(spark, output, table="expensive_books")) == rows_of(
        report_df
    )
    assert_matches_job_sql(
        member_fines(spark, output, stored_details=True), odd_source, member_fines
    )
    streamed_df = stream_branch_performance(spark, output)
    assert_matches_job_sql(streamed_df, odd_source, stream_branch_performance)
    with pytest.raises(KeyError, match="no table fines"):
        adhoc.scan_table(spark, output, table="fines")


def test_stream_rejects_unsupported_or_missing_sources(
    spark, three_files, output, tmp_path
):
    adhoc.add_column(spark, three_files, output)
    with pytest.raises(ValueError, match="is a warehouse"):
        stream_overdue_alerts(spark, output)
    for folder in (tmp_path, tmp_path / "mistyped"):
        with pytest.raises(FileNotFoundError):
            stream_overdue_alerts(spark, str(folder))


def test_merging_duplicate_loans_preserves_damage_reports(spark, tmp_path, output):
    source = write_dataset(
        tmp_path / "source",
        issued_status=[
            (key, "M1", None, date(2024, 1, 1), "K1") for key in ("L1", "L2")
        ],
        return_status=[("R1", "L1"), ("R2", "L2")],
        damage_reports=[("L2",)],
    )
    repairs.merge_duplicate_loans(spark, source, output)
    graded_df = edits.grade_returns(spark, source, output)
    assert rows_of(graded_df, "issued_id", "book_quality") == [("L1", "Damaged")] * 2


def test_insert_and_delete_do_not_rewrite_unaffected_files(spark, three_files, output):
    warehouse = Warehouse(spark, output, three_files)
    original_files = set(warehouse.read("issued_status").inputFiles())
    loan_df = literal_rows(spark, [("L9",)], "issued_id string")
    files_after_insert = set(
        adhoc.insert_named_columns(warehouse, "issued_status", loan_df).inputFiles()
    )
    assert original_files < files_after_insert
    remaining_df = edits.delete_loan(spark, three_files, output, issued_id="L12")
    replaced_files = files_after_insert - set(remaining_df.inputFiles())
    assert [Path(file).name for file in replaced_files] == ["part-002.parquet"]
    assert remaining_df.count() == 12
    with pytest.raises(ConstraintViolation, match="primary key"):
        adhoc.insert_named_columns(Warehouse(spark, output), "issued_status", loan_df)


def test_column_constraints_are_enforced_in_downstream_warehouse(
    spark, three_files, output, tmp_path
):
    assert adhoc.alter_column_required(
        spark, three_files, output, max_length=2
    ).isEmpty()
    edits.grade_returns(spark, three_files, output)

    def update_all_rows(table: str, **assignments: str):
        downstream_path = str(tmp_path / "later")
        return adhoc.update_where(
            spark,
            output,
            downstream_path,
            table=table,
            where="true",
            assign=assignments,
        )

    for table, assignments in [
        ("issued_status", {"issued_member_id": "NULL"}),
        ("issued_status", {"issued_member_id": "'M22'"}),
        ("return_status", {"book_quality": "repeat('q', 16)"}),
    ]:
        with pytest.raises(ConstraintViolation):
            update_all_rows(table, **assignments)
    assert update_all_rows("return_status", book_quality="repeat('q', 15)").count() == 1
    with pytest.raises(ConstraintViolation, match="column limits"):
        update_all_rows("return_status", book_quality="book_quality || 'q'")
