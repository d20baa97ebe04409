"""Jobs that apply circulation desk issue and return requests to the stored tables.

Each request is recorded with its outcome in `call_outcomes`, in the same release as the loans,
returns and books it changes. Rerunning a job on the same `output` therefore processes only new
requests. Validation rules are defined in `lendlake.operators.circulation`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lendlake.operators import circulation
from lendlake.operators.changes import conform_to_schema
from lendlake.operators.circulation import ISSUE, ISSUED, RETURN, RETURNED
from lendlake.operators.joins import distinct_keys
from lendlake.plans.edits import with_quality
from lendlake.session import in_parallel
from lendlake.sources.warehouse import Draft, Warehouse

OUTCOMES = "call_outcomes"

_CALL_VALIDATORS = {
    frozenset([ISSUE]): circulation.judge_issues,
    frozenset([RETURN]): circulation.judge_returns,
    frozenset([ISSUE, RETURN]): circulation.judge_calls,
}


def get_unprocessed_calls(draft: Draft, requests: DataFrame) -> DataFrame:
    """Return the requests that have no stored outcome yet."""
    processed = draft.existing(OUTCOMES)
    if processed is None:
        return requests
    # A lower bound on seq lets the scan skip files containing older outcomes.
    min_seq = requests.agg(F.min("seq")).first()[0]
    join_keys = ["kind", "seq"]
    return requests.dropDuplicates(join_keys).join(
        processed.filter(col("seq") >= min_seq), join_keys, "left_anti"
    )


def apply_calls(draft: Draft, requests: DataFrame, kinds: Sequence[str]) -> None:
    """Validate new requests of the given kinds and write outcomes and changes to the draft."""
    outcomes = _CALL_VALIDATORS[frozenset(kinds)](
        draft.tables, requests, draft.existing(OUTCOMES)
    )
    apply_outcomes(draft, draft.append(OUTCOMES, outcomes), kinds)


def apply_outcomes(draft: Draft, outcomes: DataFrame, kinds: Sequence[str]) -> None:
    """Append loans and returns for accepted requests and update the affected books' status."""
    tables = draft.tables
    accepted = outcomes.filter(col("outcome").isin(ISSUED, RETURNED))
    writes = [
        lambda: draft.edit(
            "books",
            lambda books: books.join(
                distinct_keys(accepted, "isbn"), "isbn", "left_semi"
            ),
            lambda books: circulation.with_new_status(books, outcomes),
        )
    ]
    if ISSUE in kinds:
        loans = conform_to_schema(circulation.new_loans(outcomes), tables.loans.schema)
        writes.append(lambda: draft.append("issued_status", loans))
    if RETURN in kinds:
        returns = conform_to_schema(
            circulation.new_returns(outcomes), with_quality(tables.returns).schema
        )
        writes.append(lambda: draft.append("return_status", returns))
    in_parallel(draft.spark, writes)


def apply_logs(draft: Draft, *kinds: str) -> None:
    """Apply unprocessed requests from the logs of the given kinds."""
    apply_calls(
        draft,
        get_unprocessed_calls(
            draft, circulation.read_logged_requests(draft.tables, kinds)
        ),
        kinds,
    )


def _process_calls(
    spark: SparkSession, source: str, output: str | None, *kinds: str
) -> Warehouse:
    warehouse = Warehouse(spark, output, source)
    with warehouse.release() as draft:
        apply_logs(draft, *kinds)
    return warehouse


def _read_outcomes(warehouse: Warehouse, kind: str) -> DataFrame:
    """Read outcomes of one kind, adding current book status, a message and the date if accepted."""
    book_status = warehouse.read("books").select(
        "isbn", col("status").alias("book_status")
    )
    accepted_date = when(
        col("outcome").isin(ISSUED, RETURNED), col("requested_at").cast("date")
    )
    return (
        warehouse.read(OUTCOMES)
        .filter(col("kind") == kind)
        .join(book_status, "isbn", "left")
        .withColumns({"day": accepted_date, "message": circulation.message()})
    )


def issue_books(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Issue each requested, available book once and update its status; reject other requests."""
    outcomes = _read_outcomes(_process_calls(spark, source, output, ISSUE), ISSUE)
    return outcomes.select(
        "seq",
        "request_id",
        "outcome",
        col("day").alias("issued_date"),
        "book_status",
        "message",
    )


def return_books(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Process return requests: record each return and mark its book as available."""
    return _read_outcomes(_process_calls(spark, source, output, RETURN), RETURN).select(
        "seq",
        "request_id",
        "outcome",
        col("day").alias("return_date"),
        col("issued_book_name").alias("book_name"),
        "book_status",
        "message",
    )


def replay_circulation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply issue and return requests in event order, so a returned book can be reissued."""
    outcomes = _process_calls(spark, source, output, ISSUE, RETURN).read(OUTCOMES)
    return outcomes.select("kind", "seq", "request_id", "isbn", "outcome")
