"""Validate table changes against unique key, foreign key and column constraints.

Validation is incremental: only rows in added files are checked. Violations that also appear in
the removed files are pre-existing and are allowed to remain.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from lendlake.functions.text import too_long
from lendlake.schema import PRIMARY_KEYS, ForeignKey, Limit, Rule, UniqueKey
from lendlake.sources.tables import Tables


class ConstraintViolation(ValueError):
    """Raised when a strict check finds rows that violate a constraint."""


class Change(NamedTuple):
    """Rows from the files added to a table and from the files removed, if any."""

    added: DataFrame
    removed: DataFrame | None


def enforce(violations: DataFrame, rule: str) -> DataFrame:
    """Raise with sample rows if there are violations; otherwise return an empty DataFrame."""
    if examples := violations.take(3):
        raise ConstraintViolation(
            f"{rule} violated, e.g. {[row.asDict() for row in examples]}"
        )
    return violations.limit(0)


def new_violations(
    rules: Iterable[Rule], changes: Mapping[str, Change], tables: Tables
) -> Iterator[tuple[DataFrame, str]]:
    """Yield (new violations, rule name) for each affected rule, given the updated `tables`."""
    for rule in rules:
        match rule:
            case Limit(table, column, max_length, required) if table in changes:
                is_invalid = too_long(column, max_length) | (isnull(column) & required)
                yield _written_values(changes[table], column).filter(
                    is_invalid
                ), "column limits"
            case UniqueKey(table, column) if table in changes:
                keys = tables[table].select(col(column).cast("string"))
                matched = keys.join(
                    _written_values(changes[table], column), column, "left_semi"
                )
                yield matched.groupBy(column).count().filter(
                    col("count") > 1
                ), "primary key"
            case ForeignKey(name, child, column, parent):
                key = col(PRIMARY_KEYS[parent]).alias(column)
                if child in changes:
                    refs = (
                        _written_values(changes[child], column)
                        .select(column)
                        .dropna()
                        .distinct()
                    )
                    # Filter to the referenced keys first to avoid shuffling a large parent table.
                    matched = tables[parent].select(key).join(refs, column, "left_semi")
                    yield refs.join(matched, column, "left_anti"), name
                if parent in changes and changes[parent].removed is not None:
                    deleted = (
                        changes[parent]
                        .removed.select(key)
                        .subtract(tables[parent].select(key))
                    )
                    yield tables[child].select(column).distinct().join(
                        deleted, column
                    ), name


def _written_values(change: Change, column: str) -> DataFrame:
    """Return a column's inserted or updated values, each paired with its row's first column."""

    def select_values(df: DataFrame) -> DataFrame:
        return df.select(df[0].cast("string").alias("row"), col(column).cast("string"))

    if change.removed is None or column not in change.removed.columns:
        return select_values(change.added)
    deltas = select_values(change.added).withColumn("sign", lit(1))
    deltas = deltas.union(select_values(change.removed).withColumn("sign", lit(-1)))
    net_counts = deltas.groupBy("row", column).agg(F.sum("sign").alias("surplus"))
    return net_counts.filter(col("surplus") > 0).drop("surplus")
