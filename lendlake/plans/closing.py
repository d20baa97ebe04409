"""Period-end close for the lending database."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from lendlake.functions.dates import days_between
from lendlake.functions.money import calculate_fine, sum_or_zero
from lendlake.operators import circulation
from lendlake.operators.joins import apply_bloom_filter
from lendlake.operators.loans import open_loans, is_past_due, with_branch_id
from lendlake.plans import desk, edits, merges
from lendlake.policy import DAILY_FINE, LOAN_DAYS
from lendlake.session import in_parallel, union_all
from lendlake.sources import Tables
from lendlake.sources.scratch import materialize_all, scratch_scope
from lendlake.sources.warehouse import Draft, Warehouse

_FIGURES = "close_figures"
_TAKEN = "closed_entries"
_STILL_OUT = "close_open_loans"

# Event timestamp column for each log table.
_TIMESTAMP_COLUMNS = {
    "book_changes": "changed_at",
    "address_changes": "changed_at",
    "issue_requests": "requested_at",
    "return_requests": "requested_at",
}


def month_end_close(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    days: Sequence[date] = (date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1)),
) -> DataFrame:
    """Run `close_period` for each date chronologically and return metrics for all closed periods."""
    location = Warehouse(spark, output).location
    *_, metrics_df = (
        close_period(spark, source, output=location, as_of=day) for day in sorted(days)
    )
    return metrics_df


def close_period(
    spark: SparkSession, source: str, *, output: str, as_of: date
) -> DataFrame:
    """Apply unprocessed log entries dated before `as_of` and save the period's branch metrics.

    Catalogue edits are applied first, then address changes, then circulation requests in order.
    Each branch's metrics cover the loans and returns added by this close, their revenue, and the
    loans overdue at `as_of` with their fines. Table updates and metrics are committed atomically,
    and closing a period is idempotent. Returns the metrics for all periods closed so far.
    """
    warehouse = Warehouse(spark, output, source)
    closed_dates = warehouse.marks.get("closes", [])
    if as_of.isoformat() not in closed_dates:
        if closed_dates and as_of.isoformat() < closed_dates[-1]:
            raise ValueError(
                f"{warehouse.location} is already closed up to {closed_dates[-1]}"
            )
        with scratch_scope(spark), warehouse.release() as draft:
            _apply_period_close(draft, as_of)
            draft.marks["closes"] = [*closed_dates, as_of.isoformat()]
    return warehouse.read(_FIGURES)


def _apply_period_close(draft: Draft, as_of: date) -> None:
    def append_with_as_of(name: str, df: DataFrame) -> DataFrame:
        return draft.append(name, df.select(lit(as_of).alias("as_of"), "*"))

    is_snapshot_current = draft.marks.get(_STILL_OUT) == _loan_folders(draft)
    prior_open_df = draft.existing(_STILL_OUT) if is_snapshot_current else None
    logs = _get_pending_entries(draft, as_of)
    processed_df = union_all(
        logs[name].select(lit(name).alias("log"), "seq") for name in _TIMESTAMP_COLUMNS
    )
    in_parallel(
        draft.spark,
        [
            lambda: merges.merge_edits(draft, logs["book_changes"]),
            lambda: append_with_as_of(
                "close_unusable_edits", merges.find_invalid_edits(logs["book_changes"])
            ),
            lambda: edits.change_addresses(draft, logs["address_changes"]),
            lambda: append_with_as_of(_TAKEN, processed_df),
        ],
    )
    draft.settle()
    requests = circulation.read_logged_requests(logs, circulation.REQUEST_LOGS)
    outcomes_df = append_with_as_of(
        "close_outcomes", circulation.judge_calls(draft.tables, requests)
    )
    desk.apply_outcomes(draft, outcomes_df, list(circulation.REQUEST_LOGS))
    draft.settle()
    open_loans_df = draft.replace(
        _STILL_OUT, _get_open_loans(draft.tables, outcomes_df, prior_open_df)
    )
    draft.marks[_STILL_OUT] = _loan_folders(draft)
    append_with_as_of(
        _FIGURES,
        _compute_branch_metrics(draft.tables, outcomes_df, open_loans_df, as_of),
    )


def _loan_folders(draft: Draft) -> list[list[str]]:
    """Return the loan and return tables' storage folders, which change whenever their data does."""
    table_names = ("issued_status", "return_status")
    return [
        draft.stored[name]["folders"] for name in table_names if name in draft.stored
    ]


def _get_open_loans(
    tables: Tables, outcomes_df: DataFrame, prior_open_df: DataFrame | None
) -> DataFrame:
    """Return open loans, checking only previously open and new loans if `prior_open_df` is given."""
    columns = ["issued_id", "issued_date", "issued_emp_id"]
    if prior_open_df is not None:
        loans_df = prior_open_df.union(
            circulation.new_loans(outcomes_df).select(columns)
        )
        returns_df = apply_bloom_filter(tables.returns, loans_df, "issued_id")
        tables = tables.replacing(issued_status=loans_df, return_status=returns_df)
    return open_loans(tables).select(columns)


def _get_pending_entries(draft: Draft, as_of: date) -> Tables:
    processed_df = draft.existing(_TAKEN)

    def read_pending(name: str) -> DataFrame:
        eligible_df = draft.tables[name].filter(
            col(_TIMESTAMP_COLUMNS[name]) < lit(as_of).cast("timestamp_ntz")
        )
        if processed_df is None:
            return eligible_df
        return eligible_df.join(
            processed_df.filter(col("log") == name), "seq", "left_anti"
        )

    return Tables.of(
        **dict(
            zip(
                _TIMESTAMP_COLUMNS,
                materialize_all(*map(read_pending, _TIMESTAMP_COLUMNS)),
                strict=True,
            )
        )
    )


def _compute_branch_metrics(
    tables: Tables, outcomes_df: DataFrame, still_out: DataFrame, as_of: date
) -> DataFrame:
    accepted_df = outcomes_df.filter(
        col("outcome").isin(circulation.ISSUED, circulation.RETURNED)
    )
    is_new_loan = col("outcome") == circulation.ISSUED
    priced_df = accepted_df.join(
        tables.books.select("isbn", "rental_price"), "isbn", "left"
    )
    activity_df = priced_df.select(
        "issued_id",
        is_new_loan.cast("long").alias("issued"),
        (~is_new_loan).cast("long").alias("returned"),
        when(is_new_loan, col("rental_price")).alias("revenue"),
    )
    loans_df = tables.loans.select("issued_id", "issued_emp_id")
    overdue_df = still_out.filter(is_past_due(as_of, LOAN_DAYS))
    metric_inputs = [
        loans_df.select("issued_emp_id").distinct(),
        apply_bloom_filter(loans_df, accepted_df, "issued_id").join(
            activity_df, "issued_id"
        ),
        overdue_df.select(
            "issued_emp_id", days_between("issued_date", as_of).alias("days")
        ),
    ]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("issued", "returned", "revenue", "days")
    ]
    return (
        union_all(metric_inputs)
        .groupBy("issued_emp_id")
        .agg(*sum_exprs, count("days").alias("overdue_loans"))
        .transform(with_branch_id, tables.employees)
        .groupBy("branch_id")
        .agg(
            zeroifnull(F.sum("issued")).alias("issued"),
            zeroifnull(F.sum("returned")).alias("returned"),
            sum_or_zero("revenue").alias("revenue"),
            F.sum("overdue_loans").alias("overdue_loans"),
            calculate_fine(zeroifnull(F.sum("days")), DAILY_FINE).alias("fines"),
        )
    )
