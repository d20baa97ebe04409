"""Ad hoc queries, DDL and DML on a single table, for tasks without a dedicated job.

As in a database, a change is rejected atomically if it would introduce a duplicate or missing key,
exceed a length limit or create an orphan row: `ConstraintViolation` is raised and nothing is
published. Conditions and assigned values are Spark SQL expressions.
"""

from collections.abc import Collection, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from lendlake.operators import changes, constraints
from lendlake.schema import (
    BASE_RULES,
    FOREIGN_KEYS,
    MAX_ID_LENGTH,
    MAX_TITLE_LENGTH,
    PRIMARY_KEYS,
    SCHEMAS,
    Limit,
)
from lendlake.sources import Source, Warehouse, catalog, load
from lendlake.sources.rules import enforce
from lendlake.sources.warehouse import Transform


def scan_table(
    spark: SparkSession, source: Source, *, table: str = "books"
) -> DataFrame:
    """Read all rows and columns of a base table, or of a report from its `output` location."""
    return load(spark, source, whole=True)[table]


def create_table_as(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    namespace: str | None = None,
    name: str = "books_never_lent",
    query: str = (
        "SELECT * FROM {books} ANTI JOIN (SELECT DISTINCT issued_book_isbn FROM {issued_status})"
        " ON isbn = issued_book_isbn"
    ),
) -> DataFrame:
    """Create a table from a Spark SQL query, where `{NAME}` is a placeholder for a source table."""
    tables = load(spark, source, whole=True)
    referenced_tables = {
        table: tables[table] for table in SCHEMAS if f"{{{table}}}" in query
    }
    return catalog.snapshot(
        spark.sql(query, **referenced_tables), name, namespace, output
    )


def add_column(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "return_status",
    column: str = "book_quality",
    kind: str = "string",
) -> DataFrame:
    """Append an all-null column of data type `kind` to a table without rewriting any rows."""
    warehouse = Warehouse(spark, output, source)
    with warehouse.release() as draft:
        draft.append(
            table, changes.add_column(draft.tables[table], column, kind).limit(0)
        )
    return warehouse.read(table)


def alter_column_required(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "issued_status",
    column: str = "issued_member_id",
    max_length: int = MAX_ID_LENGTH,
) -> DataFrame:
    """Alter a column to a non-null, length-limited string, or return the violating values.

    If there are no violations, the constraint is saved with the table and enforced on later writes.
    """
    warehouse = Warehouse(spark, output, source)
    altered = constraints.alter_column_required(
        warehouse.read(table), column, max_length
    )
    return _apply_column_limit(
        warehouse, Limit(table, column, max_length, required=True), *altered
    )


def alter_column_nullable(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "issued_status",
    column: str = "issued_book_name",
    max_length: int = MAX_TITLE_LENGTH,
) -> DataFrame:
    """Alter a column to a nullable, length-limited string, or return the values that are too long.

    If there are no violations, the constraint is saved with the table and enforced on later writes.
    """
    warehouse = Warehouse(spark, output, source)
    altered = constraints.alter_column_nullable(
        warehouse.read(table), column, max_length
    )
    return _apply_column_limit(warehouse, Limit(table, column, max_length), *altered)


def backfill_nulls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "books",
    column: str = "category",
    value: str = "Uncategorised",
) -> DataFrame:
    """Fill the nulls in a column with `value`, cast to the column's type."""
    return change_table(
        Warehouse(spark, output, source),
        table,
        lambda df: df.filter(isnull(column)),
        lambda df: changes.backfill_nulls(df, column, value),
        written=[column],
    )


def update_where(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "books",
    where: str = "lower(trim(status)) IN ('yes', 'no')",
    assign: Mapping[str, str] = MappingProxyType({"status": "lower(trim(status))"}),
) -> DataFrame:
    """Update columns in the rows matching a condition; by default, normalize the status flags."""
    assignments = {column: expr(value) for column, value in assign.items()}
    return change_table(
        Warehouse(spark, output, source),
        table,
        lambda df: df.filter(where),
        lambda df: changes.update_where(df, expr(where), assignments),
        written=assignments,
        removes_keys=PRIMARY_KEYS.get(table) in assignments,
    )


def delete_where(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "return_status",
    where: str = "issued_id IS NULL",
) -> DataFrame:
    """Delete the rows matching a condition; by default, return records with a null loan ID."""
    return change_table(
        Warehouse(spark, output, source),
        table,
        lambda df: df.filter(where),
        lambda df: changes.delete_where(df, expr(where)),
        removes_keys=True,
    )


def insert_rows(warehouse: Warehouse, table: str, new_rows: DataFrame) -> DataFrame:
    """Append complete rows to a table, matching columns by position."""
    return insert_named_columns(
        warehouse, table, changes.rename_by_position(new_rows, warehouse.read(table))
    )


def insert_named_columns(
    warehouse: Warehouse, table: str, new_rows: DataFrame
) -> DataFrame:
    """Append rows to a table, matching columns by name and filling missing columns with null."""
    with warehouse.release() as draft:
        draft.append(
            table, changes.conform_to_schema(new_rows, draft.tables[table].schema)
        )
        draft.check(BASE_RULES)
    return warehouse.read(table)


def update_by_key(warehouse: Warehouse, table: str, updates: DataFrame) -> DataFrame:
    """Update base table rows by primary key, setting the columns present in `updates`."""
    key = PRIMARY_KEYS[table]
    duplicate_keys = (
        updates.dropna(subset=key).groupBy(key).count().filter(col("count") > 1)
    )
    enforce(duplicate_keys, "one update per key")
    return change_table(
        warehouse,
        table,
        lambda df: df.join(updates, key, "left_semi"),
        lambda df: changes.update_by_key(df, key, updates),
        written=updates.drop(key).columns,
    )


def change_table(
    warehouse: Warehouse,
    table: str,
    row_filter: Transform,
    transform: Transform,
    written: Collection[str] = (),
    removes_keys: bool = False,
) -> DataFrame:
    """Rewrite the files containing rows selected by `row_filter`, then validate and publish.

    Only constraints the change can affect are checked: those on the `written` columns and, if
    `removes_keys` is set, the foreign keys that reference the table.
    """
    rules = [
        rule for rule in BASE_RULES if rule.table == table and rule.column in written
    ]
    rules += [fk for fk in FOREIGN_KEYS if removes_keys and fk.parent == table]
    with warehouse.release() as draft:
        draft.edit(table, row_filter, transform)
        draft.check(rules)
    return warehouse.read(table)


def _apply_column_limit(
    warehouse: Warehouse, limit: Limit, altered_df: DataFrame, violations: DataFrame
) -> DataFrame:
    if violations.isEmpty():
        with warehouse.release() as draft:
            if altered_df.dtypes != draft.tables[limit.table].dtypes:
                draft.replace(limit.table, altered_df)
            draft.require(limit)
    return violations
