"""Erase the personal data of inactive members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count

from lendlake.operators.changes import update_where
from lendlake.operators.joins import distinct_keys, flag_matching_keys
from lendlake.operators.loans import with_returns
from lendlake.session import union_all
from lendlake.sources import Tables, Warehouse
from lendlake.sources.rules import enforce

_LOG = "erasure_log"


def erase_lapsed_members(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    before: date = date(2022, 11, 15),
) -> DataFrame:
    """Erase members with no activity since `before` and no open loans.

    Their member rows and address changes are deleted, and their loans are kept with a null member
    ID. Members with a null registration or issue date, or any logged issue request, are retained.
    Returns the erasure log, which contains only IDs and counts.

    A warehouse retains old versions, so `output` must be new or contain only this erasure. The
    source is not modified; its owner is responsible for decommissioning it.
    """
    warehouse = Warehouse(spark, output, source)
    warehouse.pin(erased_before=before.isoformat())
    if warehouse.has(_LOG):
        return warehouse.read(_LOG)
    if warehouse.version:
        raise ValueError(
            f"{warehouse.location} has older versions that would keep personal data"
        )

    with warehouse.release() as draft:
        tables = draft.tables
        erased = draft.replace(_LOG, _find_inactive_members(tables, before))
        borrower_ids = erased.select(col("member_id").alias("issued_member_id"))
        flagged = flag_matching_keys(
            tables.loans, borrower_ids, "issued_member_id", "erased"
        )
        unlinked = update_where(flagged, col("erased"), {"issued_member_id": None})
        members, address_changes, loans = draft.replace_all(
            members=_exclude_members(tables.members, erased),
            address_changes=_exclude_members(tables["address_changes"], erased),
            issued_status=unlinked.drop("erased"),
        )
        tables_to_check = (
            members,
            address_changes,
            loans.withColumnRenamed("issued_member_id", "member_id"),
        )
        remaining_ids = union_all(
            df.select("member_id") for df in tables_to_check
        ).distinct()
        enforce(remaining_ids.join(erased, "member_id", "left_semi"), "erasure")
    return erased


def _exclude_members(df: DataFrame, erased: DataFrame) -> DataFrame:
    return df.join(erased, "member_id", "left_anti").select(*df.columns)


def _find_inactive_members(tables: Tables, before: date) -> DataFrame:
    is_old_closed_loan = (col("issued_date") < before).eqNullSafe(True) & (
        col("return_count") > 0
    )
    loan_stats = (
        with_returns(tables.loans, tables.returns)
        .groupBy(col("issued_member_id").alias("member_id"))
        .agg(
            count("*").alias("loans_unlinked"),
            bool_and(is_old_closed_loan).alias("idle"),
        )
    )
    address_change_counts = tables["address_changes"].groupBy("member_id").count()
    requester_ids = distinct_keys(tables["issue_requests"], "issued_member_id").toDF(
        "member_id"
    )
    return (
        tables.members.filter(col("reg_date") < before)
        .select("member_id")
        .join(requester_ids, "member_id", "left_anti")
        .join(loan_stats, "member_id", "left")
        .filter(~col("idle").eqNullSafe(False))
        .join(
            address_change_counts.toDF("member_id", "changes_deleted"),
            "member_id",
            "left",
        )
        .drop("idle")
        .fillna(0)
    )
