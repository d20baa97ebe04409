"""Jobs that repair data quality issues where the correction is unambiguous."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    nullif,
    struct,
    translate,
    upper,
    when,
)

from lendlake.functions.text import tidy
from lendlake.operators.joins import distinct_keys, join_aggregates
from lendlake.quality.loans import duplicate_loans
from lendlake.schema import FOREIGN_KEYS, PRIMARY_KEYS, ForeignKey
from lendlake.sources import Tables, Warehouse
from lendlake.sources.scratch import materialize, materialize_all
from lendlake.sources.warehouse import Draft


def repair_loan_references(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Repair misformatted member ids, employee ids and ISBNs on loans.

    An orphaned foreign key is replaced if it matches exactly one parent key, ignoring case, spaces
    and hyphens. All other orphans are left unchanged. Returns one row per replacement.
    """
    with Warehouse(spark, output, source).release() as draft:
        return repair_references(draft)


def repair_references(draft: Draft) -> DataFrame:
    """Write the loans with corrected foreign keys and return the replacements."""
    foreign_keys = [key for key in FOREIGN_KEYS if key.child == "issued_status"]
    corrections = materialize_all(
        *(_find_reference_corrections(draft.tables, key) for key in foreign_keys)
    )
    columns = [key.column for key in foreign_keys]
    return _apply_corrections(
        draft, "issued_status", dict(zip(columns, corrections, strict=True))
    )


def _find_reference_corrections(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    def normalize_key(column: str) -> Column:
        return nullif(upper(translate(column, " -", "")), lit("")).alias("bare")

    parent_keys = tables[foreign_key.parent].select(
        col(PRIMARY_KEYS[foreign_key.parent]).alias("key")
    )
    child_keys = distinct_keys(tables[foreign_key.child], foreign_key.column).toDF(
        "old_value"
    )
    unambiguous_keys = (
        parent_keys.groupBy(normalize_key("key"))
        .agg(F.min("key").alias("new_value"), count("*").alias("keys"))
        .filter(col("keys") == 1)
    )
    return (
        child_keys.join(parent_keys, col("old_value") == col("key"), "left_anti")
        .select("old_value", normalize_key("old_value"))
        .join(unambiguous_keys, "bare")
        .select("old_value", "new_value")
    )


def standardize_catalogue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    columns: Sequence[str] = ("category", "author", "publisher"),
) -> DataFrame:
    """Standardize case and spacing variants of catalogue values to their most frequent spelling.

    Reports compare text exactly, so variants would split one category into several. Ties go to the
    shortest spelling, then to the first in lexicographic order. Returns one row per replacement.
    """
    with Warehouse(spark, output, source).release() as draft:
        corrections = {
            column: _find_spelling_corrections(draft.tables.books, column)
            for column in columns
        }
        return _apply_corrections(draft, "books", corrections)


def _find_spelling_corrections(df: DataFrame, column: str) -> DataFrame:
    spelling_counts = df.groupBy(col(column).alias("old_value")).count().dropna()
    spelling_counts = materialize(
        spelling_counts.withColumn("tidied", tidy("old_value"))
    )
    canonical = F.min(struct(-col("count"), length("old_value"), "old_value"))[
        "old_value"
    ]
    return (
        join_aggregates(
            spelling_counts,
            spelling_counts.groupBy("tidied").agg(canonical.alias("new_value")),
            "tidied",
        )
        .filter(col("old_value") != col("new_value"))
        .select("old_value", "new_value")
    )


def _apply_corrections(
    draft: Draft, table_name: str, corrections: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply per-column `(old, new)` corrections, write the table and return the changed values."""
    table = joined = draft.tables[table_name]
    for column, lookup in corrections.items():
        joined = joined.join(lookup.toDF(column, f"new_{column}"), column, "left")
    change_structs = [
        struct(
            lit(column).alias("column_name"),
            col(column).alias("old_value"),
            col(f"new_{column}").alias("new_value"),
        )
        for column in corrections
    ]
    changes = array(
        *(when(change["new_value"].isNotNull(), change) for change in change_structs)
    )
    new_values = {column: coalesce(f"new_{column}", column) for column in corrections}
    corrected = joined.withColumns({**new_values, "cells": changes}).select(
        *table.columns, "cells"
    )
    stored = draft.replace(table_name, corrected, remarks=["cells"])
    return stored.select(PRIMARY_KEYS[table_name], inline("cells")).dropna(
        subset="column_name"
    )


def merge_duplicate_loans(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Remove the loans found by `duplicate_loans` and remap their returns to the surviving loan.

    A book scanned twice is otherwise billed twice, and its second loan stays open and accrues
    fines. No return or damage report is lost or orphaned. The removed rows are appended in full to
    `merged_loans`, with the surviving loan's id as `kept_id`, and returned.
    """
    with Warehouse(spark, output, source).release() as draft:
        return merge_duplicates(draft)


def merge_duplicates(draft: Draft) -> DataFrame:
    """Write the deduplicated loans and remap foreign keys to the surviving loans."""
    loans = draft.tables.loans
    id_mapping = materialize(
        duplicate_loans(draft.spark, draft.tables).select("issued_id", "kept_id")
    )

    def remap_loan_ids(df: DataFrame) -> DataFrame:
        joined = df.join(id_mapping, "issued_id", "left")
        return joined.withColumn("issued_id", coalesce("kept_id", "issued_id"))[
            df.columns
        ]

    draft.replace_all(
        issued_status=loans.join(id_mapping, "issued_id", "left_anti"),
        return_status=remap_loan_ids(draft.tables.returns),
        damage_reports=remap_loan_ids(draft.tables["damage_reports"]),
    )
    return draft.append("merged_loans", loans.join(id_mapping, "issued_id"))
