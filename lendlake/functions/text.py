"""String expressions. Lengths and positions are measured in code points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
    zip_with,
)


def tidy(text: Column | str) -> Column:
    """Normalize text by lowercasing, trimming spaces and collapsing repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def too_long(text: Column | str, max_length: int) -> Column:
    """Check whether text exceeds `max_length` characters. Null input returns false, not null."""
    return coalesce(length(text) > max_length, lit(False))


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    matches = zip_with(split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b))
    prefix_length = array_position(array_append(matches, False), False) - 1
    return least(prefix_length.cast("int"), length(left))
