"""Streaming jobs over loans and returns, which may arrive in either order with unbounded delay."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    date_format,
    greatest,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from lendlake.functions.dates import to_calendar_date
from lendlake.policy import AS_OF, LOAN_DAYS
from lendlake.reports.branches import branch_totals, sum_by_branch
from lendlake.session import in_parallel, union_all
from lendlake.sources.scratch import materialize_with_metrics, scratch_scope
from lendlake.sources.warehouse import Draft, Warehouse
from lendlake.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    table_stream,
)

_PENDING = "pending_loans"
_ALERTS = "overdue_alerts"
_WITHDRAWN = "withdrawn_alerts"
_ALERT_COLUMNS = ("issued_id", "issued_member_id", "due_date")


def stream_branch_performance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the `branch_performance` report from the loan and return streams.

    The streaming state holds each loan and its return count. Each micro-batch applies a delta to
    the report: it adds its loans' current contributions and retracts their previous ones.
    """
    warehouse = Warehouse(spark, output, source)
    report_table = "branch_performance"

    def update_report(draft: Draft, batch: DataFrame) -> None:
        current_state = batch.filter("is_state")
        existing_report = draft.existing(report_table)
        if existing_report is None:
            draft.replace(
                report_table,
                branch_totals(_signed_entries(current_state, 1), draft.tables),
            )
            return
        batch_activity = _aggregate_loan_activity(
            batch.filter(isnull("is_state"))
        ).toDF("issued_id", "new", "added")
        previous_state = current_state.join(
            batch_activity.filter(isnull("new")), "issued_id"
        ).withColumn("returns", col("returns") - col("added"))
        delta = branch_totals(
            _signed_entries(current_state, 1).union(
                _signed_entries(previous_state, -1)
            ),
            draft.tables,
        )
        draft.replace(report_table, sum_by_branch(existing_report.union(delta)))

    loans = table_stream(spark, source, "issued_status", files_per_batch).select(
        "issued_id", struct("issued_book_isbn", "issued_emp_id").alias("loan")
    )
    returns = table_stream(spark, source, "return_status", files_per_batch).select(
        "issued_id", lit(1).cast("long").alias("returns")
    )
    events = union_all([loans, returns.dropna()])
    state = _aggregate_loan_activity(events).withColumn("is_state", lit(True))
    process_available_batches(
        union_all([state, events]),
        warehouse,
        report_table,
        update_report,
        keyed_state=True,
    )
    return warehouse.read(report_table)


def _aggregate_loan_activity(events: DataFrame) -> DataFrame:
    """Return one row per loan ID with its `loan` struct, if present, and its `returns` count."""
    aggregations = F.max("loan").alias("loan"), F.sum("returns").alias("returns")
    return events.groupBy("issued_id").agg(*aggregations)


def _signed_entries(activity: DataFrame, sign: int) -> DataFrame:
    return activity.dropna(subset="loan").select(
        "loan.*",
        (greatest("returns", lit(1)) * sign).alias("issued"),
        (zeroifnull("returns") * sign).alias("returned"),
    )


def stream_overdue_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF,
    loan_days: int = LOAN_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert for each loan that was due before `as_of` and not returned by its due date.

    The streaming state holds each loan's due date and earliest return, and each micro-batch appends
    its updated loans to `pending_loans`. Event dates never advance the evaluation date. After all
    available input is processed, pending loans that are past due on `as_of` move to
    `overdue_alerts`. If an on-time return arrives in a later run, its alert is recorded once in
    `withdrawn_alerts`. Returns the alerts that have not been withdrawn.
    """
    warehouse = Warehouse(spark, output)
    warehouse.pin(loan_days=loan_days)
    loans = table_stream(spark, source, "issued_status", files_per_batch).select(
        "issued_id",
        "issued_member_id",
        date_add("issued_date", loan_days).alias("due_date"),
    )
    returns = table_stream(spark, source, "return_status", files_per_batch)
    events = [
        loans.dropna(subset="due_date"),
        returns.select("issued_id", "return_date").dropna(),
    ]
    aggregations = (
        F.min(name).alias(name)
        for name in ("issued_member_id", "due_date", "return_date")
    )
    state = union_all(events).groupBy("issued_id").agg(*aggregations)
    process_available_batches(
        state, warehouse, _ALERTS, _append_pending_loans, keyed_state=True
    )
    with scratch_scope(spark), warehouse.release() as draft:
        _resolve_pending_loans(draft, to_calendar_date(as_of))
    return warehouse.read(_ALERTS).join(
        warehouse.read(_WITHDRAWN), "issued_id", "left_anti"
    )


def _append_pending_loans(draft: Draft, batch: DataFrame) -> None:
    returned_on_time = (
        (col("return_date") <= col("due_date")).eqNullSafe(True).alias("timely")
    )
    draft.append(
        _PENDING,
        batch.dropna(subset="due_date").select(*_ALERT_COLUMNS, returned_on_time),
    )


def _resolve_pending_loans(draft: Draft, as_of: date) -> None:
    """Emit or withdraw alerts for pending loans; only open loans not yet past due stay pending.

    Alerts are partitioned by due month, and reads are pruned to the months of the pending loans.
    """
    partition_spec = {"due_month": date_format("due_date", "yyyy-MM")}
    returned_on_time = col("timely")
    is_past_due = col("due_date") < as_of
    pending, due_months = materialize_with_metrics(
        draft.tables[_PENDING]
        .groupBy(*_ALERT_COLUMNS)
        .agg(F.max(returned_on_time).alias("timely")),
        collect_set(partition_spec["due_month"]),
    )

    def read_due_partitions(table: str) -> DataFrame:
        if draft.warehouse.has(table):
            return draft.warehouse.read_parts(table, lambda month: month in due_months)
        return pending.limit(0)

    alert_candidates = pending.filter(~returned_on_time).join(
        read_due_partitions(_ALERTS), "issued_id", "left_anti"
    )
    false_alerts = pending.filter(returned_on_time).join(
        read_due_partitions(_ALERTS), "issued_id", "left_semi"
    )
    withdrawals = false_alerts.join(
        read_due_partitions(_WITHDRAWN), "issued_id", "left_anti"
    )
    in_parallel(
        draft.spark,
        [
            lambda: draft.append_parts(
                _ALERTS,
                alert_candidates.filter(is_past_due).drop("timely"),
                partition_spec,
            ),
            lambda: draft.append_parts(
                _WITHDRAWN, withdrawals.drop("timely"), partition_spec
            ),
            lambda: draft.replace(_PENDING, alert_candidates.filter(~is_past_due)),
        ],
    )
