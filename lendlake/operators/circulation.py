"""Batch evaluation of circulation requests against the lending rules.

A request issues or returns one book. Both kinds use `REQUEST_SCHEMA`, where `request_id` is the id
of the new loan or return and `issued_id` identifies the loan. The `judge_` functions add an
`outcome` to each request, equivalent to processing the requests sequentially in `seq` order, with
returns first on ties:

- an issue is `unavailable` unless its book is on the shelf, else `invalid` if it fails validation,
  else `issued`;
- a return is `invalid` if it fails validation, else `unknown_loan` if the loan does not exist, else
  `returned`, even if the loan was already returned.

A request fails validation if its new id is null, already stored or used by any earlier request of
the same kind, if a value is too long, or if it references a nonexistent member or employee. Only
`issued` and `returned` requests change state.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lendlake import policy, schema
from lendlake.functions.text import too_long
from lendlake.operators.changes import conform_to_schema, update_by_key, update_where
from lendlake.operators.joins import distinct_keys, join_aggregates, apply_bloom_filter
from lendlake.operators.reachability import find_reachable_nodes
from lendlake.operators.scans import OrderedGroups, first_after
from lendlake.schema import MOMENT, NUMBER, TEXT
from lendlake.session import union_all
from lendlake.sources.scratch import materialize, materialize_all
from lendlake.sources.tables import Tables

ISSUE, RETURN = "issue", "return"
ISSUED, RETURNED = "issued", "returned"
UNAVAILABLE = "unavailable"
INVALID = "invalid"
UNKNOWN_LOAN = "unknown_loan"

REQUEST_LOGS = {ISSUE: "issue_requests", RETURN: "return_requests"}

REQUEST_SCHEMA = schema.columns(
    kind=TEXT,
    seq=NUMBER,
    requested_at=MOMENT,
    request_id=TEXT,
    issued_id=TEXT,
    issued_member_id=TEXT,
    issued_book_name=TEXT,
    isbn=TEXT,
    issued_emp_id=TEXT,
    book_quality=TEXT,
)

_LENGTH_LIMITS = {
    "request_id": schema.MAX_ID_LENGTH,
    "issued_id": schema.MAX_ID_LENGTH,
    "issued_member_id": schema.MAX_ID_LENGTH,
    "issued_book_name": schema.MAX_TITLE_LENGTH,
    "isbn": schema.MAX_ID_LENGTH,
    "issued_emp_id": schema.MAX_ID_LENGTH,
    "book_quality": schema.MAX_QUALITY_LENGTH,
}


def log_to_requests(log: DataFrame, kind: str) -> DataFrame:
    """Convert issue or return log entries to `REQUEST_SCHEMA`."""
    id_column = "issued_id" if kind == ISSUE else "return_id"
    requests = log.withColumns({"kind": lit(kind), "request_id": col(id_column)})
    return conform_to_schema(
        requests.withColumnRenamed("issued_book_isbn", "isbn").drop("return_id"),
        REQUEST_SCHEMA,
    )


def read_logged_requests(tables: Tables, kinds: Iterable[str]) -> DataFrame:
    """Read and union the request logs of the given kinds."""
    return union_all(
        log_to_requests(tables[REQUEST_LOGS[kind]], kind) for kind in kinds
    )


def outcomes_to_requests(outcomes: DataFrame) -> DataFrame:
    """Recover the original requests by removing the values added during evaluation."""
    null_loan_details = {"isbn": None, "issued_book_name": None}
    return update_where(outcomes, col("kind") == RETURN, null_loan_details).select(
        *REQUEST_SCHEMA.names
    )


def judge_issues(
    tables: Tables, calls: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Evaluate issue requests only, granting each available book to its first valid request.

    `earlier` holds the requests from previous batches, whose ids cannot be reused.
    """
    issues = materialize(_validate_issues(tables, calls, earlier))
    first_valid_issues = (
        issues.filter(col("sound") & col("on_shelf"))
        .groupBy("isbn")
        .agg(F.min("seq").alias("winner"))
    )
    outcome = (
        when(~col("on_shelf") | (col("seq") > col("winner")), UNAVAILABLE)
        .when(col("sound"), ISSUED)
        .otherwise(INVALID)
    )
    return join_aggregates(issues, first_valid_issues, "isbn", "left").select(
        *REQUEST_SCHEMA.names, outcome.alias("outcome")
    )


def judge_returns(
    tables: Tables, calls: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Evaluate return requests only, adding the loan's ISBN and title to `returned` requests."""
    return _return_outcomes(_validate_returns(tables, calls, earlier)).drop("sound")


def judge_calls(
    tables: Tables, calls: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Evaluate issues and returns together, so that a returned book can be reissued."""
    return evaluate_requests_with_validity(tables, calls, earlier).drop("sound")


def evaluate_requests_with_validity(
    tables: Tables, calls: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Evaluate requests like `judge_calls`, keeping the validity flag `sound`.

    This avoids collecting all requests for a book in one task. A book is unavailable after any
    valid issue request, so the next one succeeds if and only if an accepted return falls between
    them. A return is accepted if its loan is stored or its issue request succeeded. Each return is
    therefore an edge from its own issue request to the book's next one, and the successful requests
    are those reachable from initially available books and returns of stored loans.
    """
    issues, returns = materialize_all(
        _validate_issues(tables, calls, earlier),
        _validate_returns(tables, calls, earlier),
    )
    returns = _with_requested_loans(returns, issues)
    timeline = materialize(_with_next_valid_issue(issues, returns))
    edges = timeline.filter(
        ~col("is_issue") & col("next_contender").isNotNull()
    ).select(
        col("isbn").alias("group"),
        col("issue_seq").alias("source"),
        col("next_contender").alias("target"),
    )
    granted = find_reachable_nodes(edges).toDF("seq").withColumn("outcome", lit(ISSUED))

    resolved_issues = granted.union(_find_invalid_issues_on_shelf(timeline, granted))
    issue_outcomes = issues.join(resolved_issues, "seq", "left").fillna(
        {"outcome": UNAVAILABLE}
    )
    loan = when(col("loan_exists"), col("loan"))
    return_outcomes = _return_outcomes(
        _with_loan_exists(returns, granted).withColumn("loan", loan)
    )
    return issue_outcomes.select(*return_outcomes.columns).union(return_outcomes)


def new_loans(outcomes: DataFrame) -> DataFrame:
    """Build loan records from `issued` requests, using the request date as the issue date."""
    return outcomes.filter(col("outcome") == ISSUED).select(
        "issued_id",
        "issued_member_id",
        "issued_book_name",
        col("requested_at").cast("date").alias("issued_date"),
        col("isbn").alias("issued_book_isbn"),
        "issued_emp_id",
    )


def new_returns(outcomes: DataFrame) -> DataFrame:
    """Build return records from `returned` requests, with the request date and no book details."""
    return outcomes.filter(col("outcome") == RETURNED).select(
        col("request_id").alias("return_id"),
        "issued_id",
        col("requested_at").cast("date").alias("return_date"),
        "book_quality",
    )


def with_new_status(books: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update each book's status from its latest accepted request."""
    is_issued = col("outcome") == ISSUED
    latest_request = F.max(struct("seq", is_issued.alias("lent")))
    status = when(latest_request["lent"], policy.ON_LOAN).otherwise(policy.AVAILABLE)
    accepted = outcomes.filter(col("outcome").isin(ISSUED, RETURNED))
    return update_by_key(
        books, "isbn", accepted.groupBy("isbn").agg(status.alias("status"))
    )


def message() -> Column:
    """Build the user-facing message for a request's outcome."""
    outcome = col("outcome")
    outcome_text = (
        when(outcome == ISSUED, "Loan recorded")
        .when(outcome == RETURNED, "Back on the shelf")
        .when(outcome == UNAVAILABLE, "Not on the shelf")
        .when(outcome == UNKNOWN_LOAN, "No such loan")
        .otherwise("Request refused as faulty")
    )
    subject = when(col("kind") == ISSUE, col("isbn")).otherwise(col("issued_book_name"))
    return concat_ws(": ", outcome_text, subject)


def _validate_requests(
    calls: DataFrame, kind: str, stored_ids: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Deduplicate requests of one kind and add `sound`: the id is unused and no value too long."""
    matches_kind = col("kind") == kind
    calls = calls.filter(matches_kind)
    used_ids = stored_ids.toDF("request_id")
    if earlier is not None:
        used_ids = used_ids.union(
            distinct_keys(earlier.filter(matches_kind), "request_id")
        )
    first_uses = (
        calls.filter(col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.min("seq").alias("seq"))
    )
    # Prefilter the used ids so the batch can be joined without shuffling the large table.
    conflicting_ids = apply_bloom_filter(used_ids, calls, "request_id").join(
        first_uses, "request_id", "left_semi"
    )
    unused_ids = first_uses.join(conflicting_ids, "request_id", "left_anti").toDF(
        "free_id", "seq"
    )
    exceeds_limit = reduce(
        or_, (too_long(name, limit) for name, limit in _LENGTH_LIMITS.items())
    )
    return (
        calls.dropDuplicates(["seq"])
        .join(unused_ids, "seq", "left")
        .select(
            *REQUEST_SCHEMA.names,
            (col("free_id").isNotNull() & ~exceeds_limit).alias("sound"),
        )
    )


def _validate_issues(
    tables: Tables, calls: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Validate issue requests, adding the `sound`, `catalogued` and initial `on_shelf` flags."""
    member = col("issued_member_id")
    employee = col("issued_emp_id")
    has_valid_refs = member.eqNullSafe(col("member_id")) & employee.eqNullSafe(
        col("emp_id")
    )
    availability = tables.books.select(
        "isbn", col("status").eqNullSafe(policy.AVAILABLE).alias("on_shelf")
    )
    return (
        _validate_requests(calls, ISSUE, tables.loans.select("issued_id"), earlier)
        .join(tables.members.select("member_id"), member == col("member_id"), "left")
        .join(tables.employees.select("emp_id"), employee == col("emp_id"), "left")
        .join(availability, "isbn", "left")
        .select(
            *REQUEST_SCHEMA.names,
            (col("sound") & has_valid_refs).alias("sound"),
            col("on_shelf").isNotNull().alias("catalogued"),
            col("on_shelf").eqNullSafe(True).alias("on_shelf"),
        )
    )


def _validate_returns(
    tables: Tables, calls: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Validate return requests, adding the `sound` flag and `loan` details for stored loans."""
    stored_loans = tables.loans.select(
        "issued_id", _loan_details("issued_book_isbn").alias("loan")
    )
    loan_ids = calls.filter(col("kind") == RETURN).select("issued_id")
    candidate_loans = apply_bloom_filter(stored_loans, loan_ids, "issued_id")
    returns = _validate_requests(
        calls, RETURN, tables.returns.select("return_id"), earlier
    )
    return join_aggregates(returns, candidate_loans, "issued_id", "left")


def _loan_details(isbn_column: str) -> Column:
    return struct(col(isbn_column).alias("isbn"), "issued_book_name")


def _return_outcomes(returns: DataFrame) -> DataFrame:
    is_valid, loan = col("sound"), col("loan")
    outcome = (
        when(~is_valid, INVALID).when(loan.isNull(), UNKNOWN_LOAN).otherwise(RETURNED)
    )
    details = {
        name: when(is_valid, loan[name]) for name in ("isbn", "issued_book_name")
    }
    return returns.withColumns(details).select(
        *REQUEST_SCHEMA.names, outcome.alias("outcome"), is_valid
    )


def _with_requested_loans(returns: DataFrame, issues: DataFrame) -> DataFrame:
    """Add `loan` and `issue_seq` to returns that reference an earlier valid issue request."""
    requested_loans = issues.filter(col("sound") & col("catalogued")).select(
        "issued_id",
        col("seq").alias("issue_seq"),
        _loan_details("isbn").alias("requested"),
    )
    prior_loan = when(col("issue_seq") < col("seq"), col("requested"))
    joined = returns.join(requested_loans, "issued_id", "left")
    return joined.withColumn("loan", coalesce("loan", prior_loan))


def _with_loan_exists(df: DataFrame, granted: DataFrame) -> DataFrame:
    """Add `loan_exists`, true if the row depends on no issue request or on a granted one."""
    joined = join_aggregates(
        df, granted.toDF("issue_seq", "granted"), "issue_seq", "left"
    )
    return joined.withColumn("loan_exists", isnull("issue_seq") | isnotnull("granted"))


def _find_invalid_issues_on_shelf(timeline: DataFrame, granted: DataFrame) -> DataFrame:
    """Return `(seq, outcome)` for invalid issue requests made while the book is available.

    Between valid issue requests, a book is available from the first accepted availability event
    until the next valid issue request.
    """
    interval_keys = ["isbn", "next_contender"]
    # Wrap seq in a struct so that the null seq of an initially available book sorts first.
    available_since = (
        _with_loan_exists(timeline.filter(~col("is_issue")), granted)
        .filter("loan_exists")
        .groupBy(*interval_keys)
        .agg(F.min(struct("seq")).alias("shelved"))
    )
    return (
        join_aggregates(timeline.filter("is_issue"), available_since, interval_keys)
        .filter(col("shelved") <= struct("seq"))
        .select("seq", lit(INVALID).alias("outcome"))
    )


def _with_next_valid_issue(issues: DataFrame, returns: DataFrame) -> DataFrame:
    """Return invalid issues and candidate availability events, each with `next_contender`.

    `next_contender` is the seq of the book's next valid issue request. An availability event is
    either a return that may be accepted or, with a null seq, a book's initial availability.
    """
    events = union_all(
        [
            issues.filter("catalogued").select(
                "isbn",
                "seq",
                lit(True).alias("is_issue"),
                col("sound").alias("contends"),
            ),
            issues.filter("on_shelf").select("isbn").distinct(),
            returns.filter(col("sound") & col("loan.isbn").isNotNull()).select(
                "loan.isbn", "seq", "issue_seq"
            ),
        ]
    ).fillna(False)
    return (
        OrderedGroups.of(events, ["isbn"], ["seq", "is_issue"])
        .scan(next_contender=first_after(when(col("contends"), col("seq"))))
        .filter(~col("contends"))
        .drop("contends")
    )
