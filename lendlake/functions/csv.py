"""Strict parsing of individual CSV records.

Spark's CSV parser is lenient: it closes an unterminated quote at the end of a line, rounds
decimals and truncates dates. Ingestion must reject such records instead, so the format of the line
and of each typed field is validated here before the parsed value is used.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_csv,
    lit,
    replace,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructType

NULL_TOKEN = "NULL"

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking, keeping matching linear in the line length.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{QUOTED_FIELD}|[^",]*+)'
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def build_header(schema: StructType) -> str:
    """Build the CSV header line for a schema."""
    return ",".join(f'"{name}"' for name in schema.names)


def is_header(line: Column, schema: StructType) -> Column:
    """Check whether a line lists the schema's columns in order, ignoring case and quoting."""
    name_patterns = (f'(?:{name}|"{name}")' for name in map(re.escape, schema.names))
    return line.rlike(rf"(?i)\A{','.join(name_patterns)}\z")


def record(schema: StructType) -> Column:
    """Serialize a row as a CSV record, with nulls as unquoted `NULL` and other values quoted."""
    quote = lit('"')
    escaped = (
        replace(col(name).cast("string"), quote, lit('""')) for name in schema.names
    )
    fields = (coalesce(concat(quote, text, quote), lit(NULL_TOKEN)) for text in escaped)
    return concat_ws(",", *fields)


def has_field_count(line: Column, count: int) -> Column:
    """Check whether a line consists of exactly `count` well-formed fields."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{count - 1}}}\z")


def split_fields(line: Column, schema: StructType) -> Column:
    """Split a line into a struct of untrimmed strings; empty and `NULL` fields become null."""
    string_schema = ", ".join(f"`{name}` string" for name in schema.names)
    options = {"escape": '"', "nullValue": NULL_TOKEN, "emptyValue": NULL_TOKEN}
    return from_csv(line, string_schema, options)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is malformed or would lose precision."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return when(text.rlike(_DATE), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        exact_decimal_pattern = (
            rf"\A[+-]?(?=\.?\d)\d*(?:\.\d{{0,{data_type.scale}}}0*)?\z"
        )
        return when(text.rlike(exact_decimal_pattern), text.try_cast(data_type))
    return text.try_cast(data_type)
