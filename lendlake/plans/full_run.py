"""End-to-end lending pipeline, from base tables to stored reports."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lendlake.functions.money import TOTAL_TYPE, sum_or_zero
from lendlake.operators.circulation import ISSUE, RETURN
from lendlake.operators.constraints import (
    foreign_key_violations,
    primary_key_violations,
)
from lendlake.plans import desk, edits
from lendlake.plans.database import REPORTS
from lendlake.policy import AVAILABLE, DAMAGED
from lendlake.reports.branches import performance_figures
from lendlake.reports.catalogue import books_priced_above, issue_counts
from lendlake.reports.members import find_recent_borrowers
from lendlake.reports.overdue import fines_per_member, overdue_details
from lendlake.schema import BASE_TABLES
from lendlake.session import union_all
from lendlake.sources import Tables, catalog, files
from lendlake.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)


def full_lending_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = date(2025, 2, 1),
    namespace: str | None = None,
    loan_to_delete: str = "IS101",
) -> DataFrame:
    """Check keys, apply edits, returns and issues, and store five reports; return control totals.

    Each step reads the output of earlier steps, and reports are snapshots taken when their step
    runs. A step's tables and completion marker are committed atomically, so a rerun on the same
    `output` resumes after the last completed step and applies each step exactly once.
    """
    warehouse = Warehouse(spark, output, source)
    warehouse.pin(
        source=files.qualify_path(spark, source),
        as_of=as_of.isoformat(),
        loan_to_delete=loan_to_delete,
    )
    for name, step in build_steps(as_of, loan_to_delete).items():
        finished_steps = warehouse.marks.get("finished_steps", [])
        if name not in finished_steps:
            log.info("step: %s", name)
            with warehouse.release() as draft:
                step(draft)
                draft.marks["finished_steps"] = [*finished_steps, name]

    names = [*BASE_TABLES, *REPORTS]
    namespace = catalog.register_tables(
        warehouse, [*names, desk.OUTCOMES, "member_fines"], namespace
    )
    return control_totals(Tables.in_namespace(spark, namespace), names)


def build_steps(
    as_of: date, loan_to_delete: str
) -> dict[str, Callable[[Draft], object]]:
    """Return the pipeline steps by name, in execution order."""
    delete_condition = col("issued_id") == loan_to_delete
    return {
        "check keys": _report_key_violations,
        "insert books": edits.add_new_books,
        "update addresses": edits.change_addresses,
        "grade returns": edits.set_grades,
        "delete loan": lambda draft: edits.remove_loans(draft, delete_condition),
        "report on books": lambda draft: draft.replace_all(
            book_issue_summary=issue_counts(draft.tables),
            expensive_books=books_priced_above(draft.tables),
        ),
        "return books": lambda draft: desk.apply_logs(draft, RETURN),
        "report on branches and members": lambda draft: draft.replace_all(
            branch_performance=performance_figures(draft.tables),
            active_members=find_recent_borrowers(draft.tables, as_of),
        ),
        "issue books": lambda draft: desk.apply_logs(draft, ISSUE),
        "report on overdue loans": lambda draft: _store_fines(draft, as_of),
        "store unedited tables": lambda draft: draft.replace_all(
            branch=draft.tables.branch, employees=draft.tables.employees
        ),
    }


def _report_key_violations(draft: Draft) -> None:
    violations = draft.replace_all(
        primary_key_violations=primary_key_violations(draft.tables),
        foreign_key_violations=foreign_key_violations(draft.tables),
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d faulty keys and %d orphans before any edit",
            *(df.count() for df in violations),
        )


def _store_fines(draft: Draft, as_of: date) -> None:
    details = draft.replace(
        "overdue_loan_details", overdue_details(draft.tables, as_of)
    )
    draft.replace("member_fines", fines_per_member(details, as_of))


def control_totals(tables: Tables, names: list[str]) -> DataFrame:
    """Return each table's row count and a control total for detecting skipped or repeated steps."""
    measures: dict[str, Column] = {
        "books": (col("status") == AVAILABLE).cast("long"),
        "members": col("member_address").isNotNull().cast("long"),
        "return_status": (col("book_quality") == DAMAGED).cast("long"),
        "book_issue_summary": col("issued_count"),
        "expensive_books": col("rental_price"),
        "branch_performance": col("total_revenue"),
        "overdue_loan_details": col("days_overdue"),
    }
    totals = {name: sum_or_zero(measure) for name, measure in measures.items()}
    return union_all(
        tables[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            totals.get(name, lit(None).cast(TOTAL_TYPE)).alias("control_total"),
        )
        for name in names
    )
