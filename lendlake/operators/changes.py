"""Insert, update, delete and add-column operations. Each returns a new DataFrame without writing."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import DataType, StructField, StructType


def add_column(table: DataFrame, name: str, data_type: DataType | str) -> DataFrame:
    """Append a column that is null in every row."""
    if name.lower() in map(str.lower, table.columns):
        raise ValueError(f"the table already has a column {name}")
    return table.withColumn(name, lit(None).cast(data_type))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`, filling missing columns with null."""
    _require_columns(schema, df.columns)
    source_cols = {name: col(name) for name in df.columns}
    return df.select(
        [
            source_cols.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def rename_by_position(df: DataFrame, table: DataFrame) -> DataFrame:
    """Rename the columns of `df` by position to match those of `table`."""
    if len(df.columns) != len(table.columns):
        raise ValueError(
            f"expected {len(table.columns)} values a row, got {len(df.columns)}"
        )
    return df.toDF(*table.columns)


def insert_rows(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append complete rows, matching columns by position."""
    return insert_named_columns(table, rename_by_position(new_rows, table))


def insert_named_columns(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append rows, matching columns by name and filling missing columns with null."""
    return table.union(conform_to_schema(new_rows, table.schema))


def update_by_key(table: DataFrame, key: str, updates: DataFrame) -> DataFrame:
    """Update rows matched on `key` with the column values in `updates`, including nulls.

    `updates` must contain at most one row per key. Unmatched keys are ignored.
    """
    _require_columns(table.schema, updates.columns)
    update_cols = [name for name in updates.columns if name != key]
    new_values = col("new_values")
    joined = table.join(
        updates.select(key, struct(*update_cols).alias("new_values")), key, "left"
    )
    updated = update_where(
        joined, new_values.isNotNull(), {name: new_values[name] for name in update_cols}
    )
    return updated.select(*table.columns)


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Assign values or expressions where `condition` is true, evaluating all on the original row."""
    schema = table.schema
    _require_columns(schema, list(values))
    return table.withColumns(
        {
            name: when(condition, lit(value).cast(schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in values.items()
        }
    )


def build_upsert_columns(
    table: DataFrame, update_cols: Sequence[str], should_update: Column
) -> list[Column]:
    """Build upsert expressions for the non-key columns from a merge's `old` and `new` structs.

    The key is the table's first column. `new` contains only `update_cols`; all other columns keep
    their old value.
    """

    def merge_field(field: StructField) -> Column:
        old_value = col("old")[field.name]
        if field.name not in update_cols:
            return old_value
        return when(
            should_update, col("new")[field.name].cast(field.dataType)
        ).otherwise(old_value)

    return [merge_field(field).alias(field.name) for field in table.schema.fields[1:]]


def backfill_nulls(table: DataFrame, column: str, value: Any) -> DataFrame:
    """Replace nulls in `column` with `value`."""
    return update_where(table, col(column).isNull(), {column: value})


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where `condition` is true, keeping rows where it is false or null."""
    return table.filter(~condition.eqNullSafe(True))


def latest_by_key(
    changelog: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = ("changed_at", "seq"),
) -> DataFrame:
    """Return the latest changelog record for each key.

    Partial aggregation keeps one record per key in each task before the shuffle.
    """
    value_cols = [name for name in changelog.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("latest")
    return changelog.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def _require_columns(schema: StructType, names: Sequence[str]) -> None:
    if unknown_cols := [name for name in names if name not in schema.names]:
        raise ValueError(f"the table has no column {', '.join(unknown_cols)}")
