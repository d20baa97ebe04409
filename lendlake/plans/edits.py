"""Routine inserts, updates and deletes on the base tables.

Each operation has a step that writes to a draft release and a job that commits only that step.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lendlake.functions.text import too_long
from lendlake.operators import changes
from lendlake.operators.constraints import alter_column_nullable
from lendlake.operators.joins import flag_matching_keys, join_aggregates
from lendlake.operators.loans import with_returns
from lendlake.policy import DAMAGED, GOOD
from lendlake.schema import (
    BASE_TABLES,
    MAX_ID_LENGTH,
    MAX_QUALITY_LENGTH,
    QUALITY_LIMIT,
    TEXT,
)
from lendlake.session import in_parallel, literal_rows
from lendlake.sources.rules import enforce
from lendlake.sources.scratch import materialize_with_metrics
from lendlake.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)


def isbn_rejection_reason() -> Column:
    """Return the reason an ISBN is an invalid key, or null. Callers may chain more `when` cases."""
    is_missing = col("isbn").isNull()
    is_too_long = too_long("isbn", MAX_ID_LENGTH)
    return when(is_missing, "missing_isbn").when(is_too_long, "isbn_too_long")


def validate_inserts(inserts: DataFrame, books: DataFrame) -> DataFrame:
    """Deduplicate sequenced inserts and add a rejection `reason`, which is null for valid rows."""
    isbn_lookup = (
        inserts.groupBy("isbn")
        .agg(F.min("seq").alias("first_seq"))
        .join(books.select("isbn", lit(True).alias("catalogued")), "isbn", "left")
    )
    reason = (
        isbn_rejection_reason()
        .when(col("catalogued"), "isbn_in_catalogue")
        .when(col("seq") > col("first_seq"), "isbn_inserted_earlier")
    )
    joined = join_aggregates(inserts.distinct(), isbn_lookup, "isbn")
    return joined.select(*inserts.columns, reason.alias("reason"))


def append_books(draft: Draft, validated: DataFrame) -> None:
    """Append accepted inserts to `books`, filling columns outside the base schema with nulls."""
    accepted = validated.filter(col("reason").isNull()).select(
        *BASE_TABLES["books"].names
    )
    draft.append(
        "books", changes.conform_to_schema(accepted, draft.tables.books.schema)
    )


def add_new_books(draft: Draft) -> None:
    """Apply the inserts in `book_changes` and write rejected rows to `refused_inserts`."""
    inserts = draft.tables["book_changes"].filter(col("op") == "insert")
    validated, rejected_count = materialize_with_metrics(
        validate_inserts(inserts, draft.tables.books), count("reason")
    )
    log.info("%d inserts refused", rejected_count)
    in_parallel(
        draft.spark,
        [
            lambda: append_books(draft, validated),
            lambda: draft.replace("refused_inserts", validated.dropna(subset="reason")),
        ],
    )


def insert_books(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert new books from `book_changes` into the catalogue, enforcing its primary key.

    An insert is rejected if its ISBN is null, too long, already catalogued or inserted earlier.
    """
    warehouse = Warehouse(spark, output, source)
    with warehouse.release() as draft:
        add_new_books(draft)
    return warehouse.read("books")


def change_addresses(draft: Draft, moves: DataFrame | None = None) -> DataFrame:
    """Apply each member's latest address change in `moves` (default: all of `address_changes`)."""
    moves = draft.tables["address_changes"] if moves is None else moves
    latest = changes.latest_by_key(moves, ["member_id"])
    addresses = latest.select("member_id", "member_address")
    updated_members = changes.update_by_key(
        draft.tables.members, "member_id", addresses
    )
    return draft.replace("members", updated_members)


def update_member_addresses(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply a batch of address changes, using each member's latest address even if it is null."""
    with Warehouse(spark, output, source).release() as draft:
        return change_addresses(draft)


def with_quality(returns: DataFrame) -> DataFrame:
    """Add a null `book_quality` column to `returns` if it is missing."""
    if "book_quality" in returns.columns:
        return returns
    return changes.add_column(returns, "book_quality", TEXT)


def set_grades(draft: Draft) -> DataFrame:
    """Backfill null `book_quality` as good, then mark returns with a damage report as damaged."""
    returns, length_violations = alter_column_nullable(
        with_quality(draft.tables.returns), "book_quality", MAX_QUALITY_LENGTH
    )
    enforce(length_violations, "the length limit of book_quality")
    draft.require(QUALITY_LIMIT)
    backfilled = changes.backfill_nulls(returns, "book_quality", GOOD)
    flagged = flag_matching_keys(
        backfilled, draft.tables["damage_reports"], "issued_id", "reported"
    )
    graded = changes.update_where(flagged, col("reported"), {"book_quality": DAMAGED})
    return draft.replace("return_status", graded.drop("reported"))


def grade_returns(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Set `book_quality` on returns: `Damaged` if the loan has a damage report, default `Good`."""
    with Warehouse(spark, output, source).release() as draft:
        return set_grades(draft)


def remove_loans(draft: Draft, condition: Column) -> None:
    """Delete loans matching `condition`, except those referenced by a return.

    Deleted and rejected counts are written to `loan_deletions`. Only matching loans are joined
    with the returns, and only files containing a deleted loan are rewritten.
    """
    loans = draft.tables.loans
    is_referenced = col("return_count") > 0
    matching, deleted_count, rejected_count = materialize_with_metrics(
        with_returns(loans.filter(condition), draft.tables.returns),
        count_if(~is_referenced),
        count_if(is_referenced),
    )
    log.info(
        "%d loans deleted, %d kept because a return refers to them",
        deleted_count,
        rejected_count,
    )
    counts = literal_rows(
        draft.spark, [(deleted_count, rejected_count)], "deleted long, refused long"
    )
    draft.replace("loan_deletions", counts)
    if deleted_count:
        ids_to_delete = matching.filter(~is_referenced).select("issued_id")
        draft.edit(
            "issued_status",
            lambda df: df.filter(condition).join(
                ids_to_delete, "issued_id", "left_semi"
            ),
            lambda df: changes.delete_where(df, condition).union(
                df.filter(condition).join(ids_to_delete, "issued_id", "left_anti")
            ),
        )


def _delete_matching_loans(warehouse: Warehouse, condition: Column) -> DataFrame:
    with warehouse.release() as draft:
        remove_loans(draft, condition)
    return warehouse.read("issued_status")


def delete_loan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    issued_id: str = "IS101",
) -> DataFrame:
    """Delete one loan unless a return references it. An unknown ID is not an error."""
    return _delete_matching_loans(
        Warehouse(spark, output, source), col("issued_id") == issued_id
    )


def write_off_old_loans(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    before: date = date(2022, 11, 15),
) -> DataFrame:
    """Delete unreturned loans issued before the cutoff date."""
    return _delete_matching_loans(
        Warehouse(spark, output, source), col("issued_date") < before
    )
