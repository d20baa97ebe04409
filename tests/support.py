"""Helpers for building small test datasets and comparing job output with expected rows."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lendlake.schema import SCHEMAS
from lendlake.statements import get_job_statement

type Rows = Iterable[Sequence | Mapping]

# Map DuckDB type names to Spark's where they differ. All integers in results are 64-bit.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "bigint",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def sample_data_path(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def add_file(source: str | Path, table_name: str, rows: Rows) -> None:
    """Append one Parquet file to a table. Each row is a tuple of leading columns or a dict."""
    schema = SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    table_dir = Path(source) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    # Streaming file sources process files in modification time order.
    os.utime(path, (1_700_000_000 + part_number, 1_700_000_000 + part_number))


def write_dataset(folder: Path, **tables: Rows) -> str:
    """Write a source directory with the given rows; all other tables are empty."""
    for name in SCHEMAS:
        add_file(folder, name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def read_rows(source: str, table_name: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def query(source: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against the tables in a source directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.execute(sql)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, comparing floating-point values last."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, type(value).__name__, value) for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual_rows = rows_of(df)
    expected_rows = sort_rows(expected)
    if actual_rows == expected_rows:
        return
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-14)
    return got == want


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as a DuckDB query."""
    expected = query(source, sql)
    dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in expected.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
    ]
    assert_rows(df, expected.fetchall())


def assert_matches_job_sql(df: DataFrame, source: str, job: Callable) -> None:
    """Assert that the DataFrame matches the result of the job's SQL statement on the source."""
    assert_matches_sql(df, source, get_job_statement(job))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[SparkSession]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
