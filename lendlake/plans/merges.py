"""Jobs that merge change logs and incremental batches into stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from lendlake.operators.changes import latest_by_key, build_upsert_columns
from lendlake.operators.joins import apply_bloom_filter
from lendlake.operators.loans import with_book
from lendlake.operators.scans import OrderedGroups, first_after, last_before, sum_before
from lendlake.plans.edits import isbn_rejection_reason
from lendlake.reports.catalogue import loans_per_isbn
from lendlake.schema import BASE_TABLES, CATALOGUE_OPS
from lendlake.session import in_parallel, union_all
from lendlake.sources.warehouse import Draft, Warehouse


def merge_book_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the catalogue change log into `books` and return each book with the action taken.

    Only the latest edit per ISBN is applied. Inserts and updates upsert the whole row (`inserted`,
    `updated`). A delete removes the book unless a loan references it (`delete_refused`). Edits with
    an unknown operation or an invalid ISBN go to `book_changes_quarantine` with the reason.
    """
    with Warehouse(spark, output, source).release() as draft:
        edits = draft.tables["book_changes"]
        books, _ = in_parallel(
            spark,
            [
                lambda: merge_edits(draft, edits),
                lambda: draft.replace(
                    "book_changes_quarantine", find_invalid_edits(edits)
                ),
            ],
        )
    return books


def find_invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct invalid catalogue edits with their rejection `reason`."""
    return (
        edits.withColumn("reason", _edit_rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def _edit_rejection_reason() -> Column:
    return isbn_rejection_reason().when(~col("op").isin(*CATALOGUE_OPS), "unknown_op")


def merge_edits(draft: Draft, edits: DataFrame) -> DataFrame:
    """Merge valid edits into `books`. Columns absent from the edits keep their values."""
    books = draft.tables.books
    detail_columns = BASE_TABLES["books"].names[1:]
    latest_edits = latest_by_key(
        edits.filter(_edit_rejection_reason().isNull()), ["isbn"]
    ).select(
        "isbn",
        (col("op") == "delete").alias("deletes"),
        struct(*detail_columns).alias("new"),
    )
    # Loan counts are only needed for deletes, so prefilter the loans to those ISBNs.
    delete_keys = edits.filter(col("op") == "delete").select(
        col("isbn").alias("issued_book_isbn")
    )
    loans = apply_bloom_filter(draft.tables.loans, delete_keys, "issued_book_isbn")
    loan_counts = loans_per_isbn(loans).withColumnRenamed("issued_book_isbn", "isbn")

    old = col("old")
    new = col("new")
    is_delete = col("deletes")
    action = (
        when(new.isNull(), "untouched")
        .when(~is_delete, when(old.isNull(), "inserted").otherwise("updated"))
        .when(old.isNotNull() & (col("issued_count") > 0), "delete_refused")
    )
    merged = (
        books.select("isbn", struct("*").alias("old"))
        .join(latest_edits.join(loan_counts, "isbn", "left"), "isbn", "full")
        .select(
            "isbn",
            *build_upsert_columns(books, detail_columns, ~is_delete),
            action.alias("action"),
        )
    )
    return draft.replace("books", merged.dropna(subset="action"), remarks=["action"])


def member_address_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each member's address history as an SCD Type 2 table.

    Version 1 is the address in `members`. Changes with the same timestamp are deduplicated to the
    highest `seq`, and a change that repeats the previous address does not create a version.
    """
    with Warehouse(spark, output, source).release() as draft:
        members = draft.tables.members.select("member_id", "member_address")
        changes = latest_by_key(
            draft.tables["address_changes"], ["member_id", "changed_at"], ["seq"]
        )
        entries = union_all(
            [members, changes.join(members, "member_id", "left_semi").drop("seq")]
        )
        # Wrap the address in a struct to distinguish a null address from no previous row.
        address = struct("member_address")
        history = (
            OrderedGroups.of(entries, ["member_id"], ["changed_at"])
            .keep(~address.eqNullSafe(col("previous")), previous=last_before(address))
            .scan(earlier=sum_before(lit(1)), valid_to=first_after(col("changed_at")))
            .select(
                "member_id",
                (col("earlier") + 1).alias("version"),
                "member_address",
                col("changed_at").alias("valid_from"),
                "valid_to",
                col("valid_to").isNull().alias("is_current"),
            )
        )
        return draft.replace("member_address_history", history)


def merge_loan_batch(
    warehouse: Warehouse, batch_id: int, loans: DataFrame, books: DataFrame
) -> DataFrame:
    """Incrementally merge a batch of new loans into `book_summary` and return the summary.

    Earlier loans are not rescanned. The batch id is committed atomically with the counts, so the
    merge is idempotent if a batch is redelivered or retried after a failure.
    """
    merged_batch_ids = warehouse.marks.get("summary_batches", [])
    if batch_id not in merged_batch_ids:
        with warehouse.release() as draft:
            counts = loans_per_isbn(loans).withColumn(
                "last_batch", lit(batch_id).cast("long")
            )
            if (existing_summary := draft.existing("book_summary")) is not None:
                counts = (
                    counts.union(
                        existing_summary.select("isbn", "issued_count", "last_batch")
                    )
                    .groupBy("issued_book_isbn")
                    .agg(
                        F.sum("issued_count").alias("issued_count"),
                        F.max("last_batch").alias("last_batch"),
                    )
                )
            summary = with_book(counts, books, "book_title").select(
                col("issued_book_isbn").alias("isbn"),
                "book_title",
                "issued_count",
                "last_batch",
            )
            draft.replace("book_summary", summary)
            draft.marks["summary_batches"] = [*merged_batch_ids, batch_id]
    return warehouse.read("book_summary")
