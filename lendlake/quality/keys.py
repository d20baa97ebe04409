"""Key and length constraint checks. With `strict`, any violation raises `ConstraintViolation`.

A delivery is read from the CSV files under `landing` if given, or the source's `import_lines`.
"""

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import constraints
from lendlake.sources import Source, Tables, delivery, load
from lendlake.sources.rules import enforce


def check_column_limits(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Find missing keys, and keys or return details over their length limit, in a delivery."""
    violations = constraints.limit_violations(
        _load_delivered_tables(spark, source, landing)
    )
    return enforce(violations, "column limits") if strict else violations


def check_primary_keys(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Find null and duplicate primary keys in the six tables of a delivery."""
    violations = constraints.primary_key_violations(
        _load_delivered_tables(spark, source, landing)
    )
    return enforce(violations, "primary keys") if strict else violations


def check_foreign_keys(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Find base table rows whose foreign keys have no matching parent row."""
    violations = constraints.foreign_key_violations(load(spark, source))
    return enforce(violations, "foreign keys") if strict else violations


def _load_delivered_tables(
    spark: SparkSession, source: Source, landing: str | None
) -> Tables:
    if landing:
        return delivery.tables_from_files(spark, landing)
    return delivery.tables_from_lines(load(spark, source)["import_lines"])
