"""Single-record insert, issue and return operations that take scalar arguments.

`source` is an existing warehouse. Each call commits immediately and follows the same rules as the
batch jobs. It returns one row with the `outcome` and the circulation desk `message`. A rejected
call changes nothing.
"""

from datetime import date, datetime, time
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import circulation
from lendlake.operators.circulation import ISSUE, ISSUED, REQUEST_LOGS, RETURN, RETURNED
from lendlake.plans import desk, edits
from lendlake.policy import AS_OF, AVAILABLE
from lendlake.schema import BASE_TABLES, SCHEMAS
from lendlake.session import literal_rows
from lendlake.sources import Warehouse
from lendlake.sources.scratch import materialize, scratch_scope


def insert_book(
    spark: SparkSession,
    source: str,
    *,
    isbn: str,
    title: str | None = None,
    category: str | None = None,
    price: Decimal | None = None,
    status: str = AVAILABLE,
    author: str | None = None,
    publisher: str | None = None,
) -> DataFrame:
    """Insert one book. The outcome is `inserted`, or `refused` if its ISBN is not a valid key."""
    warehouse = Warehouse.reopen(spark, source)
    values = (0, isbn, title, category, price, status, author, publisher)
    book = literal_rows(spark, [values], f"seq long, {BASE_TABLES['books'].toDDL()}")
    with scratch_scope(spark):
        validated = materialize(edits.validate_inserts(book, warehouse.read("books")))
        if reason := validated.first().reason:
            return _build_response(spark, "refused", f"Book refused: {reason}")
        with warehouse.release() as draft:
            edits.append_books(draft, validated)
    return _build_response(spark, "inserted", f"Book catalogued: {isbn}")


def issue_book(
    spark: SparkSession,
    source: str,
    *,
    issued_id: str,
    isbn: str,
    member_id: str | None = None,
    title: str | None = None,
    emp_id: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Issue one book. The outcome is `issued`, `unavailable` or `invalid`."""
    return _process_call(
        spark, source, ISSUE, as_of, issued_id, member_id, title, isbn, emp_id
    )


def return_book(
    spark: SparkSession,
    source: str,
    *,
    return_id: str,
    issued_id: str,
    quality: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Record one book return. The outcome is `returned`, `unknown_loan` or `invalid`."""
    return _process_call(spark, source, RETURN, as_of, return_id, issued_id, quality)


def _process_call(
    spark: SparkSession,
    location: str,
    request_type: str,
    as_of: date,
    *values: str | None,
) -> DataFrame:
    warehouse = Warehouse.reopen(spark, location)
    log_entry = (0, datetime.combine(as_of, time()), *values)
    request = circulation.log_to_requests(
        literal_rows(spark, [log_entry], SCHEMAS[REQUEST_LOGS[request_type]].toDDL()),
        request_type,
    )
    validate = (
        circulation.judge_issues if request_type == ISSUE else circulation.judge_returns
    )
    with scratch_scope(spark):
        validated = materialize(validate(warehouse.tables, request))
        outcome, message = validated.select("outcome", circulation.message()).first()
        if outcome in (ISSUED, RETURNED):
            with warehouse.release() as draft:
                desk.apply_outcomes(draft, validated, [request_type])
    return _build_response(spark, outcome, message)


def _build_response(spark: SparkSession, outcome: str, message: str) -> DataFrame:
    return literal_rows(spark, [(outcome, message)], "outcome string, message string")
