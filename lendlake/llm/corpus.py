"""Shared helpers for corpus operators: text cleanup, word tokenization and row keys."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    replace,
    split,
    transform,
    xxhash64,
)

from lendlake.sources.tables import table_path

WHITESPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `folder/name.parquet`."""
    return spark.read.parquet(table_path(folder, name))


def text_or_empty() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, dropping empty tokens."""
    return array_remove(split_on_whitespace(text), "")


def split_on_whitespace(text: Column) -> Column:
    """Split text on each ASCII whitespace character, keeping empty tokens."""
    return split(replace_chars(text, WHITESPACE[1:], " "), " ")


def replace_chars(text: Column, chars: str, replacement: str = "") -> Column:
    """Replace each character in `chars`; about twice as fast as a regex or `translate`."""
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(replacement)), chars, text
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_key(*columns: str) -> Column:
    """Hash `doc_id`, the text and `columns` to distinguish rows that share a `doc_id`."""
    return xxhash64(doc_id(), text_or_empty(), *columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_doc_results(
    docs: DataFrame, results: DataFrame, key: Column, how: str = "inner"
) -> tuple[DataFrame, str]:
    """Join results keyed by `doc_id` and `row_key` to the documents as a single struct column.

    Returns the joined DataFrame and that column's name, chosen to avoid collisions with `docs`.
    """
    result_col = unique_column_name(docs, "finding")
    key_col = unique_column_name(docs, "row_key")
    result = col(result_col)
    join_condition = [
        result["doc_id"].eqNullSafe(doc_id()),
        result["row_key"] == col(key_col),
    ]
    # Precompute the join key so the text is shuffled only if it is read after the join.
    keyed = docs.withColumn(key_col, key)
    return (
        keyed.join(
            results.select(F.struct("*").alias(result_col)), join_condition, how
        ).drop(key_col),
        result_col,
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row for each combination of `doc_id` and `key`."""
    key_col = unique_column_name(docs, "row_key")
    return (
        docs.withColumn(key_col, key).dropDuplicates(["doc_id", key_col]).drop(key_col)
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once per row."""
    struct_col = unique_column_name(df, "record")
    # The optimizer never inlines a generator into downstream filters and projections.
    with_struct = df.withColumn(struct_col, explode(array(struct)))
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)
