"""Helpers for creating, registering and reading Spark catalog tables."""

import re
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.sources import files
from lendlake.sources.scratch import new_folder
from lendlake.sources.warehouse import Warehouse


def create_namespace(
    spark: SparkSession, name: str | None = None, location: str | None = None
) -> str:
    """Create a namespace if it does not exist, and return its name.

    `name` defaults to a generated name and `location` to a new scratch directory. The session's
    current namespace is unchanged.
    """
    name = name or f"lending_{uuid4().hex}"
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"not a namespace name: {name!r}")
    path = files.qualify_path(spark, location or new_folder(spark, "namespace"))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_literal(path)}")
    return name


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read all rows and columns of a catalog table."""
    return spark.table(name)


def create_table_as(
    df: DataFrame, name: str, buckets: tuple[int, str] | None = None
) -> DataFrame:
    """Save a DataFrame as a new table and read it back. Fail if the table already exists.

    The table is a snapshot and does not reflect later changes to its inputs. Pass `buckets` as
    `(num_buckets, column)` to bucket and sort it for joins on that column.
    """
    writer = df.write
    if buckets:
        num_buckets, column = buckets
        writer = (
            df.repartition(num_buckets, column)
            .write.bucketBy(num_buckets, column)
            .sortBy(column)
        )
    writer.saveAsTable(name, format="parquet", mode="errorifexists")
    return scan_table(df.sparkSession, name)


def snapshot(
    df: DataFrame, name: str, namespace: str | None, location: str | None
) -> DataFrame:
    """Save a DataFrame with `create_table_as`, creating the namespace first if needed."""
    namespace = create_namespace(df.sparkSession, namespace, location)
    return create_table_as(df, f"{namespace}.{name}")


def register_tables(
    warehouse: Warehouse, names: Iterable[str], namespace: str | None = None
) -> str:
    """Register external tables over the warehouse's current data paths, without copying data."""
    spark = warehouse.spark
    namespace = create_namespace(spark, namespace, warehouse.location)
    for name in names:
        table = f"{namespace}.{name}"
        df = warehouse.read(name)
        if not spark.catalog.tableExists(table):
            _register_table(spark, table, warehouse.folders(name), df.schema)
        elif set(spark.table(table).inputFiles()) != set(df.inputFiles()):
            raise ValueError(f"{table} exists and holds other data")
    return namespace


def _register_table(
    spark: SparkSession, table: str, paths: list[str], schema: StructType
) -> None:
    """Register a table. Multiple directories become partitions of `TABLE_parts` behind a view."""
    if len(paths) == 1:
        spark.catalog.createTable(table, paths[0], "parquet", schema)
        return
    if any(files.is_file(spark, path) for path in paths):
        spark.catalog.createTable(table, _glob_pattern(paths), "parquet", schema)
        return
    backing_table = f"{table}_parts"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {backing_table} ({schema.toDDL()}) USING parquet"
        f" PARTITIONED BY (part int) LOCATION {_quote_literal(paths[-1].rpartition('/')[0])}"
    )
    partition_specs = (
        f"PARTITION (part = {n}) LOCATION {_quote_literal(path)}"
        for n, path in enumerate(paths)
    )
    spark.sql(
        f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
    )
    spark.sql(f"CREATE VIEW {table} AS SELECT * EXCEPT (part) FROM {backing_table}")


def _glob_pattern(paths: list[str]) -> str:
    """Build a glob matching all paths, since individual files cannot be partition locations."""
    roots = {re.match(r"\w+:(//[^/]*)?/", path)[0] for path in paths}
    if len(roots) > 1:
        raise ValueError(
            f"a catalog table cannot have single files in all of {sorted(roots)}"
        )
    root = roots.pop()
    return f"{root}{{{','.join(path.removeprefix(root) for path in paths)}}}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
