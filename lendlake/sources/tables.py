"""A lazily loaded collection of lending tables."""

from collections.abc import Callable
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.schema import SCHEMAS
from lendlake.sources import files


def table_path(source_dir: str, name: str) -> str:
    """Return a source table's path, which may be a single Parquet file or a directory."""
    return f"{source_dir}/{name}.parquet"


def table_paths(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Map table names to paths, accepting both `NAME.parquet` and catalog-style `NAME` entries."""
    if not files.exists(spark, source_dir):
        raise FileNotFoundError(source_dir)
    source_dir = files.qualify_path(spark, source_dir)
    names = files.list_names(spark, source_dir)
    return {name.removesuffix(".parquet"): f"{source_dir}/{name}" for name in names}


def whole_schema(spark: SparkSession, name: str, path: str) -> StructType:
    """Return a table's declared schema, followed by any extra columns found in its files."""
    declared = SCHEMAS.get(name, StructType())
    if declared and not spark.read.schema(declared).parquet(path).inputFiles():
        return declared
    declared_names = {column.lower() for column in declared.names}
    inferred = spark.read.parquet(path, mergeSchema=True).schema
    return StructType(
        [*declared, *(f for f in inferred if f.name.lower() not in declared_names)]
    )


class Tables:
    """An immutable mapping from table names to DataFrames.

    The base tables are also attributes; `loans` is `issued_status`, `returns` is `return_status`.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, source_dir: str, merge_schema: bool = False
    ) -> Self:
        """Load tables from a directory. `merge_schema` adds extra columns to declared schemas."""
        paths = table_paths(spark, source_dir)

        def load_table(name: str) -> DataFrame:
            if name not in paths:
                raise KeyError(f"no table {name} in {source_dir}")
            declared = None if merge_schema else SCHEMAS.get(name)
            schema = declared or whole_schema(spark, name, paths[name])
            return spark.read.schema(schema).parquet(paths[name])

        return cls(load_table)

    @classmethod
    def in_namespace(cls, spark: SparkSession, namespace: str) -> Self:
        """Load tables from a catalog namespace."""
        return cls(lambda name: spark.table(f"{namespace}.{name}"))

    @classmethod
    def of(cls, **dfs: DataFrame) -> Self:
        """Create a collection from named DataFrames."""
        return cls(dfs.__getitem__)

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a new collection with the given tables replaced."""
        return type(self)(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    @property
    def branch(self) -> DataFrame:
        return self["branch"]

    @property
    def employees(self) -> DataFrame:
        return self["employees"]

    @property
    def members(self) -> DataFrame:
        return self["members"]

    @property
    def books(self) -> DataFrame:
        return self["books"]

    @property
    def loans(self) -> DataFrame:
        return self["issued_status"]

    @property
    def returns(self) -> DataFrame:
        return self["return_status"]
