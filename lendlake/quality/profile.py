"""Column profiling for choosing data types, length limits and keys."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, DataType, StructField

from lendlake.schema import BASE_TABLES, TEXT
from lendlake.session import literal_rows, union_all
from lendlake.sources import Source, load


def profile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the null count, exact distinct count, max length and range of each base table column.

    Each table is scanned once and unpivoted; all statistics are derived from the value counts.
    """
    tables = load(spark, source)
    columns = [
        (name, column) for name in BASE_TABLES for column in tables[name].columns
    ]
    column_ids = {column: column_id for column_id, column in enumerate(columns)}
    # Use one value column per data type so that dates and amounts keep their native ordering.
    dtypes = (field.dataType for name in BASE_TABLES for field in tables[name].schema)
    non_text_types = dict.fromkeys(
        dtype for dtype in dtypes if dtype != TEXT and isinstance(dtype, AtomicType)
    )
    value_columns = {"text": TEXT} | {
        f"slot_{index}": dtype for index, dtype in enumerate(non_text_types)
    }

    def unpivot_table(name: str) -> DataFrame:
        cells = [
            _profile_cell(column_ids[name, field.name], field, value_columns)
            for field in tables[name].schema
        ]
        return tables[name].select(inline(array(*cells)))

    def aggregate_as_string(agg_func: Callable[[str], Column]) -> Column:
        return coalesce(*(agg_func(column).cast("string") for column in value_columns))

    is_null = reduce(and_, map(isnull, value_columns))
    stats = (
        union_all(map(unpivot_table, BASE_TABLES))
        .groupBy("number", *value_columns)
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(length("text")).cast("long").alias("max_length"),
            aggregate_as_string(F.min).alias("min_value"),
            aggregate_as_string(F.max).alias("max_value"),
        )
    )
    column_lookup = literal_rows(
        spark,
        [(column_id, *column) for column, column_id in column_ids.items()],
        "number int, table_name string, column_name string",
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        column_lookup.join(stats, "number", "left")
        .drop("number")
        .fillna(0, count_columns)
    )


def _profile_cell(
    column_id: int, field: StructField, value_columns: Mapping[str, DataType]
) -> Column:
    """Build the unpivot struct for a field. Nested types have no value column and become text."""
    target_type = field.dataType if field.dataType in value_columns.values() else TEXT
    values = (
        (col(field.name) if dtype == target_type else lit(None))
        .cast(dtype)
        .alias(column)
        for column, dtype in value_columns.items()
    )
    return struct(lit(column_id).alias("number"), *values)
