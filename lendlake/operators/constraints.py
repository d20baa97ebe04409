"""Key and length constraints, validated with queries because Parquet does not enforce them."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from lendlake.functions.text import too_long
from lendlake.operators.joins import broadcast_if_small, never_broadcast
from lendlake.schema import (
    BASE_TABLES,
    FOREIGN_KEYS,
    MAX_DETAIL_LENGTH,
    MAX_ID_LENGTH,
    PRIMARY_KEYS,
    RETURN_DETAILS,
    ForeignKey,
)
from lendlake.session import union_all
from lendlake.sources.tables import Tables


def alter_column_required(
    table: DataFrame, column: str, max_length: int = MAX_ID_LENGTH
) -> tuple[DataFrame, DataFrame]:
    """Cast a column to string and return the new table and its length and null violations."""
    return _alter_column(table, column, max_length, required=True)


def alter_column_nullable(
    table: DataFrame, column: str, max_length: int = MAX_DETAIL_LENGTH
) -> tuple[DataFrame, DataFrame]:
    """Cast a nullable column to string and return the new table and its length violations."""
    return _alter_column(table, column, max_length, required=False)


def violates_limits(table: str) -> Column:
    """Build a predicate for base table rows that have a null key or exceed a length limit."""
    return coalesce(*_build_limit_checks(table)).isNotNull()


def limit_violations(
    tables: Tables, table_names: Iterable[str] = BASE_TABLES
) -> DataFrame:
    """Return one row per not-null or length violation in the base tables."""
    return union_all(
        _list_violations(tables[name], _build_limit_checks(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in table_names
    )


def primary_key_violations(
    tables: Tables, table_names: Iterable[str] = BASE_TABLES
) -> DataFrame:
    """Return the null or duplicate primary keys in the base tables, with their row counts."""
    keys = union_all(
        tables[name]
        .select(lit(name), PRIMARY_KEYS[name])
        .toDF("table_name", "key_value")
        for name in table_names
    )
    counts = keys.groupBy("table_name", "key_value").agg(count("*").alias("row_count"))
    return counts.filter((col("row_count") > 1) | col("key_value").isNull())


def foreign_key_violations(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return `(constraint_name, child_key, missing_value)` for each orphaned reference.

    Foreign key values are deduplicated before the join with the parent keys, so a hot key is
    looked up once. A second pass over each child table then finds the orphaned rows.
    """
    name_col = "constraint_name"
    value_col = "missing_value"

    def unpivot_foreign_keys(child: str) -> DataFrame:
        child_fks = (fk for fk in foreign_keys if fk.child == child)
        structs = (
            struct(lit(fk.name).alias(name_col), col(fk.column).alias(value_col))
            for fk in child_fks
        )
        child_key = col(PRIMARY_KEYS[child]).alias("child_key")
        return (
            tables[child]
            .select(child_key, inline(array(*structs)))
            .dropna(subset=value_col)
        )

    references = union_all(
        map(unpivot_foreign_keys, dict.fromkeys(fk.child for fk in foreign_keys))
    )
    parent_keys = union_all(
        tables[fk.parent]
        .select(lit(fk.name), PRIMARY_KEYS[fk.parent])
        .toDF(name_col, value_col)
        for fk in foreign_keys
    )
    fk_values = references.select(name_col, value_col).distinct()
    missing = broadcast_if_small(
        fk_values.join(never_broadcast(parent_keys), [name_col, value_col], "left_anti")
    )
    return references.join(missing, [name_col, value_col], "left_semi").select(
        name_col, "child_key", value_col
    )


def with_foreign_key_violations(
    df: DataFrame, table: str, tables: Tables, column: str
) -> DataFrame:
    """Add `column`, listing the foreign keys each base table row violates, or null if none."""
    table_fks = [fk for fk in FOREIGN_KEYS if fk.child == table]
    if not table_fks:
        return df.withColumn(column, lit(None).cast("string"))
    violations = (
        foreign_key_violations(tables.replacing(**{table: df}), table_fks)
        .groupBy(col("child_key").alias(PRIMARY_KEYS[table]))
        .agg(array_join(sort_array(collect_set("constraint_name")), ",").alias(column))
    )
    return df.join(violations, PRIMARY_KEYS[table], "left")


def _alter_column(
    table: DataFrame, column: str, max_length: int, required: bool
) -> tuple[DataFrame, DataFrame]:
    altered = table.withColumn(column, col(column).cast("string"))
    return altered, _list_violations(
        altered, [_build_column_check(column, max_length, required)]
    )


def _build_column_check(column: str, max_length: int, required: bool) -> Column:
    violation = when(too_long(column, max_length), "too_long")
    if required:
        violation = violation.when(col(column).isNull(), "missing")
    details = struct(
        lit(column).alias("column_name"),
        violation.alias("violation"),
        length(column).cast("long").alias("value_length"),
    )
    return when(violation.isNotNull(), details)


def _build_limit_checks(table: str) -> list[Column]:
    detail_columns = RETURN_DETAILS if table == "return_status" else ()
    return [
        _build_column_check(PRIMARY_KEYS[table], MAX_ID_LENGTH, required=True),
        *(
            _build_column_check(column, MAX_DETAIL_LENGTH, required=False)
            for column in detail_columns
        ),
    ]


def _list_violations(table: DataFrame, checks: list[Column]) -> DataFrame:
    return (
        table.filter(coalesce(*checks).isNotNull())
        .select(col(table.columns[0]).alias("key_value"), inline(array(*checks)))
        .filter(col("violation").isNotNull())
        .select("column_name", "key_value", "violation", "value_length")
    )
