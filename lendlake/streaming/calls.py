"""Streaming jobs over desk requests: archiving, branch load, member visits and circulation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when, window

from lendlake.operators.circulation import (
    ISSUE,
    ISSUED,
    RETURN,
    RETURNED,
    outcomes_to_requests,
    judge_calls,
)
from lendlake.operators.loans import with_branch_id
from lendlake.plans import desk
from lendlake.session import in_parallel
from lendlake.sources.scratch import materialize_with_metrics
from lendlake.sources.warehouse import Draft, Warehouse
from lendlake.streaming.batches import (
    FILES_PER_BATCH,
    call_stream,
    process_available_batches,
    from_week_of,
    table_stream,
    filter_new_calls,
    week,
)


def stream_request_archive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append deduplicated desk requests to `call_archive`, partitioned by kind and day.

    Returns the request count and `seq` range of each partition.
    """
    warehouse = Warehouse(spark, output)
    day = col("requested_at").cast("date")

    def archive_batch(draft: Draft, batch: DataFrame) -> None:
        new_requests, _ = filter_new_calls(
            draft, batch, "call_archive", ["kind", "seq"]
        )
        draft.append_parts(
            "call_archive", new_requests, {"call_kind": col("kind"), "day": day}
        )

    process_available_batches(
        call_stream(spark, source, files_per_batch),
        warehouse,
        "call_archive",
        archive_batch,
    )
    return (
        warehouse.read("call_archive")
        .groupBy("kind", day.alias("day"))
        .agg(
            count("*").alias("calls"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def stream_hourly_branch_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain `hourly_branch_load`: issue request and active staff counts by branch and hour.

    Distinct staff counts are not additive, so each micro-batch recomputes all days from the date
    of its earliest request onward.
    """
    warehouse = Warehouse(spark, output, source)
    journal_table = "counted_calls"
    report_table = "hourly_branch_load"

    def update_hourly_load(draft: Draft, batch: DataFrame) -> None:
        new_requests, min_requested_at = filter_new_calls(draft, batch, journal_table)
        existing_report = draft.existing(report_table)
        if existing_report is None:
            hourly_load = _hourly_load(new_requests, draft.tables.employees)
        else:
            recompute_from = lit(min_requested_at.date()).cast("timestamp_ntz")
            processed = warehouse.read_parts(
                journal_table, from_week_of(min_requested_at)
            )
            requests = new_requests.unionByName(
                processed.filter(col("requested_at") >= recompute_from)
            )
            hourly_load = existing_report.filter(
                col("hour_start") < recompute_from
            ).union(_hourly_load(requests, draft.tables.employees))
        in_parallel(
            spark,
            [
                lambda: draft.append_parts(
                    journal_table, new_requests, week("requested_at")
                ),
                lambda: draft.replace(report_table, hourly_load),
            ],
        )

    request_stream = table_stream(spark, source, "issue_requests", files_per_batch)
    process_available_batches(
        request_stream.select("seq", "requested_at", "issued_emp_id"),
        warehouse,
        report_table,
        update_hourly_load,
    )
    return warehouse.read(report_table)


def _hourly_load(requests: DataFrame, employees: DataFrame) -> DataFrame:
    return (
        requests.groupBy("issued_emp_id", window("requested_at", "1 hour"))
        .count()
        .transform(with_branch_id, employees)
        .groupBy("branch_id", col("window.start").alias("hour_start"))
        .agg(F.sum("count").alias("calls"), count("issued_emp_id").alias("staff"))
    )


def stream_member_visits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    gap_minutes: int = 30,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each member's requests into `member_visits`, allowing gaps up to `gap_minutes`.

    Each micro-batch is merged with the stored sessions that end late enough to be affected, so a
    late-arriving request can extend a session or merge two. Earlier weekly partitions are not
    rewritten.
    """
    warehouse = Warehouse(spark, output)
    warehouse.pin(gap_minutes=gap_minutes)
    journal_table = "visit_calls"
    report_table = "member_visits"
    gap = timedelta(minutes=gap_minutes)

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        new_requests, min_requested_at = filter_new_calls(draft, batch, journal_table)
        # Requests in the same gap-sized tumbling window always share a session. Pre-aggregating
        # them limits skew: even the most active member has only one row per window.
        intervals = (
            new_requests.groupBy(
                "issued_member_id", window("requested_at", f"{gap_minutes} minutes")
            )
            .agg(
                F.min("requested_at").alias("visit_start"),
                F.max("requested_at").alias("visit_end"),
                count("*").alias("calls"),
            )
            .drop("window")
        )
        partition_filter = from_week_of(min_requested_at - gap)
        if warehouse.has(report_table):
            intervals = intervals.unionByName(
                warehouse.read_parts(report_table, partition_filter)
            )
        visits = _merge_sessions(intervals, gap)
        in_parallel(
            spark,
            [
                lambda: draft.append_parts(
                    journal_table, new_requests, week("requested_at")
                ),
                lambda: draft.replace_parts(
                    report_table, visits, week("visit_end"), partition_filter
                ),
            ],
        )

    request_stream = table_stream(spark, source, "issue_requests", files_per_batch)
    process_available_batches(
        request_stream.select("seq", "requested_at", "issued_member_id").dropna(),
        warehouse,
        report_table,
        merge_batch,
    )
    return warehouse.read(report_table)


def _merge_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    member_window = Window.partitionBy("issued_member_id").orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_pause", col("visit_start") > max_previous_end + gap)
        .withColumn("visit", count_if("after_pause").over(member_window))
        .groupBy("issued_member_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("calls").alias("calls"),
        )
        .drop("visit")
    )


def stream_circulation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply desk requests to books, loans and returns, and summarize the activity per book.

    The tables always match the output of `replay_circulation` for the requests received so far.
    """
    warehouse = Warehouse(spark, output, source)
    process_available_batches(
        call_stream(spark, source, files_per_batch),
        warehouse,
        "circulation",
        _apply_in_order,
    )
    outcome = col("outcome")
    activity = (
        warehouse.read(desk.OUTCOMES)
        .filter(outcome.isin(ISSUED, RETURNED))
        .groupBy("isbn")
        .agg(
            count_if(outcome == ISSUED).alias("issued_calls"),
            count_if(outcome == RETURNED).alias("returned_calls"),
            F.max("seq").alias("last_seq"),
        )
    )
    books = warehouse.read("books").select("isbn", "status")
    return books.join(activity, "isbn", "left").fillna(
        0, ["issued_calls", "returned_calls"]
    )


def _apply_in_order(draft: Draft, batch: DataFrame) -> None:
    """Apply a micro-batch as if all requests had arrived in `seq` order.

    An out-of-order request can change later outcomes, so each batch starts from the latest snapshot
    that precedes all its requests and replays from there. Two logs that share a sequence counter
    routinely overlap slightly. Each batch therefore also saves a snapshot before a short tail of
    requests, and usually only that tail is replayed. There is no limit on lateness.
    """
    warehouse = draft.warehouse
    seq = col("seq")
    kinds = [ISSUE, RETURN]
    max_seq_per_kind = (F.max(when(col("kind") == kind, seq)) for kind in kinds)
    requests, first_seq, last_seq, lagging_log_seq = materialize_with_metrics(
        desk.get_unprocessed_calls(draft, batch),
        F.min(seq),
        F.max(seq),
        least(*max_seq_per_kind),
    )
    if first_seq is None:
        if not warehouse.has(desk.OUTCOMES):
            desk.apply_calls(draft, requests, kinds)
        return

    last_processed_seq = warehouse.marks.get("last_seq", first_seq - 1)
    version, base_snapshot = _last_state_before(warehouse, first_seq)
    if first_seq <= last_processed_seq:
        prior_outcomes = warehouse.read(desk.OUTCOMES)
        requests = requests.unionByName(
            outcomes_to_requests(
                prior_outcomes.filter(seq > base_snapshot["seq"])
                if base_snapshot
                else prior_outcomes
            )
        )
        draft.start_from(base_snapshot["stored"] if base_snapshot else {})
    outcomes, first_outcome_seq = materialize_with_metrics(
        judge_calls(draft.tables, requests, draft.existing(desk.OUTCOMES)), F.min(seq)
    )

    # Size the tail at twice the observed or expected overlap, capped at half the evaluated range.
    overlap = max(last_processed_seq - first_seq + 1, last_seq - lagging_log_seq)
    last_seq = max(last_seq, last_processed_seq)
    seq_span = last_seq - first_outcome_seq
    snapshot_seq = last_seq - min(max(2 * overlap, seq_span // 20), seq_span // 2)
    snapshots = []
    for start_seq, end_seq in (
        (first_outcome_seq, snapshot_seq),
        (snapshot_seq + 1, last_seq),
    ):
        if start_seq <= end_seq:
            written_outcomes = draft.append(
                desk.OUTCOMES, outcomes.filter(seq.between(start_seq, end_seq))
            )
            desk.apply_outcomes(draft, written_outcomes, kinds)
            snapshots.append({"seq": end_seq, "stored": draft.settle()})
    draft.marks.update(
        built_on=version, first_seq=first_seq, last_seq=last_seq, states=snapshots
    )


def _last_state_before(warehouse: Warehouse, seq: int) -> tuple[int, dict | None]:
    """Return `(version, snapshot)` for the latest snapshot before `seq` that misses no requests."""
    for version in range(warehouse.version, 0, -1):
        metadata = warehouse.marks_at(version)
        if candidates := [
            snapshot for snapshot in metadata.get("states", []) if snapshot["seq"] < seq
        ]:
            return version, candidates[-1]
        # Older snapshots lack this release's requests, so they are only valid before its first one.
        seq = min(seq, metadata.get("first_seq", seq))
    return 0, None
