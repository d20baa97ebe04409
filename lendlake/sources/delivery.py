"""Ingestion of CSV deliveries from other library networks.

A delivery is a landing directory. A table's files are either in the subdirectory `table_name=NAME`
or at the top level as `NAME.csv` or `NAME_SUFFIX.csv`. A delivery may also arrive as the
`import_lines` table, with one row per line of each file.

Files have a header and CRLF endings. Fields are comma-separated, optionally double-quoted with
inner quotes doubled, and never trimmed; an empty field or `NULL` is null. No record spans lines.
If a header does not list the table's columns in order, the entire file is treated as malformed.
"""

import re
from collections.abc import Callable, Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    explode,
    first,
    floor,
    left,
    length,
    lit,
    raise_error,
    replace,
    sha2,
    spark_partition_id,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lendlake.functions import csv
from lendlake.schema import BASE_TABLES, TEXT
from lendlake.sources import files
from lendlake.sources.scratch import materialize_with_metrics, new_folder
from lendlake.sources.tables import Tables

# Subdirectory of a restored delivery that maps each chunk (`piece`) to its source file name.
_PIECE_NAMES = "piece_names"


def table_folder(landing_dir: str, table: str) -> str:
    """Return the path of a table's subdirectory in the landing directory."""
    return f"{landing_dir}/table_name={table}"


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read files as one row per line, in batch or streaming mode. Only LF or CRLF ends a line."""
    raw_lines = reader.option("lineSep", "\n").text(path)
    encoded_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    line = col("value")
    file_name = url_decode(encoded_name).alias("file_name")
    return raw_lines.select(
        col("_metadata.file_path").alias("file"),
        col("piece") if "piece" in raw_lines.columns else file_name,
        (col("_metadata.file_block_start") == 0).alias("in_first_block"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )


def parse_file_lines(
    lines: DataFrame, schema: StructType, landing_dir: str | None = None
) -> DataFrame:
    """Parse the `read_lines` output for complete files into rows as described in `parse_records`.

    A first pass validates each file's header. Files written by `restore_files` need `landing_dir`.
    """
    line = col("line")
    matches_header = csv.is_header(line, schema)
    # `first` is safe here because a single task reads a file's first block in order.
    first_line = first(when(col("in_first_block"), line), ignorenulls=True)
    headers, has_invalid_header, has_repeated_header = materialize_with_metrics(
        lines.groupBy("file").agg(
            first_line.alias("line"), count_if(matches_header).alias("found")
        ),
        bool_or(~matches_header),
        bool_or(col("found") > matches_header.cast("int")),
    )
    all_lines = lines.drop("in_first_block")
    records = all_lines.filter(~matches_header & (line != ""))
    if has_repeated_header:
        # After a file's first line, a line that matches the header is a data record.
        header_matches = all_lines.filter(matches_header)
        true_headers = header_matches.distinct().join(
            headers, ["file", "line"], "left_semi"
        )
        records = records.union(
            header_matches.exceptAll(true_headers.select(*all_lines.columns))
        )
    if "piece" in records.columns:
        manifest_reader = lines.sparkSession.read.schema(
            "piece string, file_name string"
        )
        records = records.join(
            manifest_reader.parquet(f"{landing_dir}/{_PIECE_NAMES}"), "piece"
        )
    if not has_invalid_header:
        return parse_records(records, schema)
    invalid_headers = headers.filter(~matches_header)
    rejected = parse_records(records.join(invalid_headers, "file", "left_semi"), schema)
    parsed = parse_records(records.join(invalid_headers, "file", "left_anti"), schema)
    return parsed.union(rejected.withColumn("malformed", lit(True)))


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse `(file_name, line)` rows into the schema columns, `file_name`, `line` and `malformed`.

    A record is malformed if it has invalid quoting, the wrong number of fields, or a field that
    is not valid for its type. The parsed values of a malformed record should not be used.
    """
    line = col("line")
    # The generator blocks predicate pushdown, which would re-parse the line for each filter.
    fields = explode(array(csv.split_fields(line, schema)))
    tokenized = lines.select("file_name", line, fields.alias("fields"))
    raw_fields = col("fields")
    parsed = tokenized.withColumns(
        {
            field.name: csv.parse_field(raw_fields[field.name], field.dataType)
            for field in schema
        }
    )
    parse_failures = [
        raw_fields[field.name].isNotNull() & col(field.name).isNull()
        for field in schema
        if field.dataType != TEXT
    ]
    is_malformed = reduce(or_, parse_failures, ~csv.has_field_count(line, len(schema)))
    return parsed.select(
        *schema.names, "file_name", "line", is_malformed.alias("malformed")
    )


def ingest_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files as a typed table. An invalid header or a malformed record fails the job."""
    error_message = concat(lit("malformed record in "), "file_name", lit(": "), "line")
    # Make the check nondeterministic so Spark cannot push it below the header validation join.
    always_true = spark_partition_id() >= 0
    is_valid = when(col("malformed"), raise_error(error_message)).otherwise(always_true)
    return (
        parse_file_lines(read_lines(spark.read, path), schema)
        .filter(is_valid)
        .select(*schema.names)
    )


def filter_record_lines(import_lines: DataFrame, tables: Collection[str]) -> DataFrame:
    """Return the data lines for the given tables, excluding headers and empty lines."""
    return import_lines.filter(
        col("table_name").isin(*tables) & (col("line_no") != 1) & (col("line") != "")
    )


def read_landing_records(
    spark: SparkSession, landing_dir: str, table: str
) -> DataFrame:
    """Read a base table's records from a landing directory. The result may be empty."""
    if not files.exists(spark, landing_dir):
        raise FileNotFoundError(landing_dir)
    matches_table = re.compile(rf"table_name={table}|{table}(_.*)?\.csv").fullmatch
    paths = [
        f"{landing_dir}/{name}"
        for name in files.list_names(spark, landing_dir)
        if matches_table(name)
    ]
    if len(paths) > 1 and table_folder(landing_dir, table) in paths:
        raise ValueError(
            f"{landing_dir} holds {table} both in a subfolder and as files"
        )
    return parse_file_lines(
        read_lines(spark.read, paths), BASE_TABLES[table], landing_dir
    )


def tables_from_files(spark: SparkSession, landing_dir: str) -> Tables:
    """Load a landing directory's well-formed records as typed base tables, without key checks."""
    return _well_formed_tables(
        lambda table: read_landing_records(spark, landing_dir, table)
    )


def tables_from_lines(import_lines: DataFrame) -> Tables:
    """Like `tables_from_files`, but read the delivery from `import_lines`."""
    return _well_formed_tables(
        lambda table: parse_records(
            filter_record_lines(import_lines, [table]), BASE_TABLES[table]
        )
    )


def _well_formed_tables(read_records: Callable[[str], DataFrame]) -> Tables:
    is_valid = ~col("malformed")
    return Tables(
        lambda table: read_records(table)
        .filter(is_valid)
        .select(*BASE_TABLES[table].names)
    )


def restore_files(
    import_lines: DataFrame, tables: Collection[str], *, piece_lines: int = 200_000
) -> str:
    """Write `import_lines` as CSV to a new landing directory, and return its path.

    Large files are split into chunks, each with a header, so no single task handles a whole file.
    Chunk directories are named by hash, since a file name may not be a valid directory name;
    `parse_file_lines` restores the original name.
    """
    spark = import_lines.sparkSession
    chunk_id = concat_ws(
        "-", sha2("file_name", 224), floor(col("line_no") / piece_lines)
    )
    chunked_lines = filter_record_lines(import_lines, tables).withColumn(
        "piece", chunk_id
    )
    records = chunked_lines.select("table_name", "piece", "line_no", "line")
    header_by_table = create_map(
        *(
            lit(text)
            for table in tables
            for text in (table, csv.build_header(BASE_TABLES[table]))
        )
    )
    partition_cols = ["table_name", "piece"]
    landing_dir = new_folder(spark, "landing")
    manifest = chunked_lines.select(*partition_cols, "file_name").distinct()
    manifest.write.parquet(f"{landing_dir}/{_PIECE_NAMES}")
    manifest = spark.read.schema(manifest.schema).parquet(
        f"{landing_dir}/{_PIECE_NAMES}"
    )
    headers = manifest.select(
        *partition_cols, header_by_table[col("table_name")].alias("line")
    )
    (
        records.unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(landing_dir, lineSep="\r\n")
    )
    for table in tables:
        files.make_folder(spark, table_folder(landing_dir, table))
    return landing_dir
