"""Table sources and sinks: directories, warehouses, the Spark catalog and CSV deliveries."""

from pyspark.sql import SparkSession

from lendlake.sources.tables import Tables
from lendlake.sources.warehouse import Warehouse, is_warehouse

type Source = str | Tables


def load(spark: SparkSession, source: Source, whole: bool = False) -> Tables:
    """Load a directory of Parquet tables or a warehouse. A `Tables` instance is returned as is.

    Set `whole` to include columns outside the declared schemas when reading a directory.
    """
    if isinstance(source, Tables):
        return source
    if is_warehouse(spark, source):
        return Warehouse(spark, source).tables
    return Tables.in_folder(spark, source, whole)
