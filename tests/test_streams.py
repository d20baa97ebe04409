"""Streams end in the same state whatever the order, the batches and the stops."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from lendlake.sources import Warehouse, files
from lendlake.streaming import batches, calls, intake, loans
from tests.desk_model import DeskModel
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_job_sql,
    write_dataset,
    rows_of,
    settings,
)

CALL_LOGS = ("issue_requests", "return_requests")
STREAMED_TABLES = (*CALL_LOGS, "address_changes", "issued_status", "return_status")
SUNDAY_NIGHT = datetime(2024, 11, 17, 23, 45)


@pytest.fixture
def stop_after_second_release(monkeypatch):
    """Fail once between publishing a batch and Spark's saving of its progress."""
    publish = files.create_text

    def interrupted(spark, path, text):
        publish(spark, path, text)
        if path.endswith("02.json"):
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(files, "create_text", interrupted)


@pytest.mark.usefixtures("stop_after_second_release")
@pytest.mark.parametrize(
    "job",
    [
        calls.stream_request_archive,
        calls.stream_hourly_branch_load,
        calls.stream_member_visits,
        calls.stream_circulation,
        intake.stream_address_upserts,
        loans.stream_branch_performance,
        loans.stream_overdue_alerts,
    ],
)
def test_shuffled_batches_with_a_replayed_one(spark, tmp_path, output, job):
    tables = generate_edge_case_tables(seed=3)
    for name in STREAMED_TABLES:
        random.Random(name).shuffle(tables[name])
    source = write_dataset(
        tmp_path / "source",
        **tables | {name: tables[name][::3] for name in STREAMED_TABLES},
    )
    for name in STREAMED_TABLES:
        add_file(source, name, tables[name][1::3])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, source, output, files_per_batch=1)
    for name in STREAMED_TABLES:
        add_file(source, name, tables[name][2::3])
    assert_matches_job_sql(job(spark, source, output, files_per_batch=1), source, job)


@pytest.mark.parametrize(
    "job", [calls.stream_request_archive, calls.stream_hourly_branch_load]
)
def test_a_batch_of_nothing_but_redeliveries_changes_nothing(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=5)
    source = write_dataset(tmp_path, **tables)
    for name in CALL_LOGS:
        add_file(source, name, tables[name][:40])
    assert_matches_job_sql(job(spark, source, files_per_batch=1), source, job)


def test_a_late_call_undoes_only_the_batches_after_it(spark, tmp_path, output):
    tables = generate_edge_case_tables(seed=4)
    arrivals = [
        range(-5, 100),
        [*range(100, 150), *range(170, 300)],
        range(90, 170),
        range(9),
    ]

    def part(name: str, seqs) -> list[tuple]:
        return [call for call in tables[name] if call[0] in seqs]

    first = {name: part(name, arrivals[0]) for name in CALL_LOGS}
    source = write_dataset(tmp_path / "source", **tables | first)
    for seqs in arrivals[1:]:
        for name in CALL_LOGS:
            add_file(source, name, part(name, seqs))
    calls.stream_circulation(spark, source, output, files_per_batch=1)
    warehouse = Warehouse(spark, output)
    assert [warehouse.marks_at(version)["built_on"] for version in (1, 2, 3)] == [
        0,
        1,
        1,
    ]
    DeskModel(source, ["issue", "return"]).assert_stored_in(warehouse)


def rows_written(spark, output: str, table: str, version: int) -> int:
    return spark.read.parquet(f"{output}/{table}/{version:06d}-*").count()


def test_overlapping_batches_redo_only_a_short_tail(spark, tmp_path, output):
    tables = generate_edge_case_tables(seed=6)
    source = write_dataset(tmp_path / "source", **tables | dict.fromkeys(CALL_LOGS, ()))
    very_late = 77
    for batch in range(10):
        for name, lag in zip(CALL_LOGS, (0, 2), strict=True):
            due = (call for call in tables[name] if (call[0] + 5 + lag) // 31 == batch)
            add_file(source, name, [call for call in due if call[0] != very_late])
    for name in CALL_LOGS:
        add_file(source, name, [call for call in tables[name] if call[0] == very_late])
    calls.stream_circulation(spark, source, output, files_per_batch=1)
    assert (
        max(rows_written(spark, output, "call_outcomes", n) for n in range(2, 12))
        < 1.2 * 62
    )
    DeskModel(source, ["issue", "return"]).assert_stored_in(Warehouse(spark, output))


def test_a_small_batch_after_a_long_history_touches_only_its_keys(
    spark, tmp_path, monkeypatch
):
    source = write_dataset(tmp_path / "source", **generate_edge_case_tables(seed=7))
    add_file(source, "members", [("alone in a file",)])
    jobs = (
        intake.stream_address_upserts,
        loans.stream_branch_performance,
        loans.stream_overdue_alerts,
    )
    for job in jobs:
        job(spark, source, str(tmp_path / job.__name__))
    add_file(
        source, "address_changes", [(999, SUNDAY_NIGHT, "alone in a file", "Lane")]
    )
    add_file(source, "return_status", [("one more", "IS7", None, date(1960, 1, 1))])

    reopen, sizes = batches._in_session, []

    def measured(session, batch):
        rows = reopen(session, batch)
        sizes.append(rows.count())
        return rows

    monkeypatch.setattr(batches, "_in_session", measured)
    for job in jobs:
        assert_matches_job_sql(
            job(spark, source, str(tmp_path / job.__name__)), source, job
        )
    assert sizes == [1, 2, 1]
    assert (
        rows_written(spark, str(tmp_path / "stream_address_upserts"), "members", 2) == 1
    )


def test_a_late_call_joins_two_visits_across_weeks(spark, tmp_path, output):
    def call(seq: int, minutes: int) -> tuple:
        return seq, SUNDAY_NIGHT + timedelta(minutes=minutes), None, "M1"

    on_time = [call(0, -20_000), call(1, 0), call(2, 60)]
    source = write_dataset(tmp_path / "source", issue_requests=on_time)
    assert calls.stream_member_visits(spark, source, output).count() == 3
    oldest_week = min(Warehouse(spark, output).folders("member_visits"))
    for _ in range(2):
        add_file(source, "issue_requests", [call(3, 30)])
        visits = calls.stream_member_visits(spark, source, output)
        assert rows_of(visits)[1:] == [
            ("M1", SUNDAY_NIGHT, SUNDAY_NIGHT + timedelta(hours=1), 3)
        ]
    assert oldest_week in Warehouse(spark, output).folders("member_visits")
    with pytest.raises(ValueError, match="gap_minutes 30, not 5"):
        calls.stream_member_visits(spark, source, output, gap_minutes=5)


def test_an_alert_is_raised_once_and_withdrawn_only_by_a_timely_return(
    spark, tmp_path, output
):
    issued = [
        {"issued_id": key, "issued_date": date(2024, 1, 1)}
        for key in ("timely", "late")
    ]
    source = write_dataset(tmp_path / "source", issued_status=issued)

    def standing(as_of: date) -> list[tuple]:
        return rows_of(
            loans.stream_overdue_alerts(spark, source, output, as_of=as_of), "issued_id"
        )

    assert standing(date(2024, 1, 31)) == []
    assert standing(date(2024, 2, 1)) == [("late",), ("timely",)]
    back = [
        ("R1", "timely", None, date(2024, 1, 31)),
        ("R2", "late", None, date(2024, 2, 1)),
    ]
    add_file(source, "return_status", back)
    assert standing(date(2024, 3, 1)) == standing(date(2024, 4, 1)) == [("late",)]
    add_file(source, "return_status", [("R3", "timely", None, date(2024, 1, 5))])
    assert standing(date(2024, 4, 1)) == [("late",)]
    assert Warehouse(spark, output).read("overdue_alerts").count() == 2
    assert Warehouse(spark, output).read("withdrawn_alerts").count() == 1


def test_a_stream_can_start_before_its_first_file(spark, tmp_path, output):
    (tmp_path / "issue_requests.parquet").mkdir()
    assert calls.stream_member_visits(spark, str(tmp_path), output).isEmpty()
    add_file(tmp_path, "issue_requests", [(1, SUNDAY_NIGHT, None, "M1")])
    assert calls.stream_member_visits(spark, str(tmp_path), output).count() == 1


@pytest.mark.parametrize(
    "job", [calls.stream_hourly_branch_load, calls.stream_member_visits]
)
def test_local_times_ignore_the_session_time_zone(spark, tmp_path, job):
    clocks_change = datetime(2024, 10, 6, 1, 10)
    logged = [
        (n, clocks_change + timedelta(minutes=n * n * 4), None, "M1") for n in range(8)
    ]
    source = write_dataset(tmp_path, issue_requests=logged)
    with settings(spark, {"spark.sql.session.timeZone": "Australia/Adelaide"}):
        assert_matches_job_sql(job(spark, source), source, job)
