"""Exact deduplication of a growing folder of documents, using stateful streaming.

State is stored in RocksDB with no watermark, so it is never evicted. For each digest it holds the
id of the first document seen and a *locator*, the file and row from which its text can be reread;
the text itself is not kept in state. On a digest match, both texts are fetched by locator and
compared in full, so hash collisions never merge different texts. Every input row is recorded in a
fingerprint log exactly once, even across restarts.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    isnull,
    length,
    lit,
    replace,
    sha2,
    struct,
)

from lendlake.llm.corpus import WHITESPACE, doc_id, unique_column_name, text_or_empty
from lendlake.operators.joins import (
    broadcast_if_small,
    join_aggregates,
    never_broadcast,
)
from lendlake.sources import files
from lendlake.sources.scratch import intermediate_folder, materialize
from lendlake.sources.warehouse import Draft, Warehouse
from lendlake.streaming.batches import (
    FILES_PER_BATCH,
    as_glob_pattern,
    process_available_batches,
    stream_reader,
)

_FINGERPRINT_LOG = "arrivals"


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def stream_exact_duplicates(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    *,
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new Parquet files at `path` and flag duplicates among all documents seen so far.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group.
    Exactly one row per group is `kept`: the one with the most code points, with ties broken by
    lowest `doc_id`, then lowest locator. Returns one row per input row, including identical rows:
    `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, `first_id` and `locator`. A longer
    duplicate that arrives later can change `keep_id`, but never `first_id`.

    The state and fingerprint log are stored under `output`; rerun with the same `output` as more
    files arrive. Input files must not be modified, since locators point into them.
    """
    path = files.qualify_path(spark, path)
    warehouse = Warehouse(spark, output or intermediate_folder(spark))
    warehouse.pin(documents=path)
    fingerprints = _stream_fingerprints(
        spark, path, warehouse.location, digest, files_per_batch
    )
    first_seen = F.min(struct("arrived", "doc_id", "locator"))
    state_updates = fingerprints.groupBy("digest").agg(first_seen.alias("first"))
    process_available_batches(
        fingerprints.unionByName(state_updates, allowMissingColumns=True),
        warehouse,
        "copies",
        partial(_record, path=path),
        keyed_state=True,
    )
    return _select_canonical_docs(warehouse.read(_FINGERPRINT_LOG))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate with `stream_exact_duplicates`, staging the rows as Parquet to get locators."""
    spark = docs.sparkSession
    staging_path = intermediate_folder(spark)
    docs.write.parquet(staging_path)
    locator_col = unique_column_name(docs, "locator")
    duplicates = (
        stream_exact_duplicates(spark, staging_path)
        .filter("not kept")
        .select("locator")
        .toDF(locator_col)
    )
    staged = spark.read.schema(docs.schema).parquet(staging_path)
    with_locator = staged.withColumn(locator_col, _locator(staged))
    return with_locator.join(
        broadcast_if_small(duplicates), locator_col, "left_anti"
    ).drop(locator_col)


def _normalise_text() -> Column:
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, text_or_empty()
    )


def _locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    # Streaming and batch reads use different URI prefixes for local paths.
    file_path = replace(metadata["file_path"], lit(":///"), lit(":/"))
    return struct(file_path.alias("file"), metadata["row_index"].alias("row"))


def _stream_fingerprints(
    spark: SparkSession, path: str, output: str, digest: Callable, files_per_batch: int
) -> DataFrame:
    """Write a fingerprint row per new document, reading its text once, and stream those rows."""
    schema = spark.read.parquet(path).schema
    docs = (
        stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(as_glob_pattern(path))
    )
    fingerprints = docs.select(
        doc_id(),
        _locator(docs).alias("locator"),
        length(text_or_empty()).alias("n_chars"),
        digest(_normalise_text()).alias("digest"),
        current_timestamp().alias("arrived"),
    )
    sink_path = f"{output}/fingerprints"
    writer = fingerprints.writeStream.option(
        "checkpointLocation", f"{output}/_progress/fingerprints"
    )
    query = writer.format("parquet").trigger(availableNow=True).start(sink_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return (
        stream_reader(spark, files_per_batch)
        .schema(fingerprints.schema)
        .parquet(sink_path)
    )


def _record(draft: Draft, batch: DataFrame, path: str) -> None:
    """Append a micro-batch's fingerprints to the log. The batch also holds their state updates.

    On a hash collision, where a row's text differs from that of the first document with the same
    digest, the row's normalised text is stored in `variant`.
    """
    state_updates = batch.filter(col("first").isNotNull()).select(
        "digest",
        col("first.doc_id").alias("first_id"),
        col("first.locator").alias("original"),
    )
    fingerprints = batch.filter(col("first").isNull()).drop("first", "arrived")
    fingerprints = materialize(
        join_aggregates(fingerprints, never_broadcast(state_updates), "digest")
    )

    matches = fingerprints.select("locator", "original").filter(
        col("locator") != col("original")
    )
    locators = matches.select(
        explode(array("locator", "original")).alias("locator")
    ).distinct()
    texts = never_broadcast(
        materialize(_fetch_texts(broadcast_if_small(locators), path))
    )
    collisions = (
        matches.join(texts, "locator")
        .join(texts.toDF("original", "original_text"), "original")
        .filter(col("text") != col("original_text"))
        .select("locator", col("text").alias("variant"))
    )
    draft.append(
        _FINGERPRINT_LOG,
        fingerprints.drop("original").join(collisions, "locator", "left"),
    )


def _fetch_texts(locators: DataFrame, path: str) -> DataFrame:
    """Return `(locator, text)` with normalised text, opening only the referenced files."""
    # Safe to collect: at most one row per input file, and the driver has already listed them all.
    file_paths = [
        file for (file,) in locators.select("locator.file").distinct().collect()
    ]
    docs = locators.sparkSession.read.parquet(path)
    with_locator = docs.select(_locator(docs).alias("locator"), "text")
    return (
        with_locator.filter(col("locator.file").isin(file_paths))
        .join(locators, "locator", "left_semi")
        .select("locator", _normalise_text().alias("text"))
    )


def _select_canonical_docs(fingerprints: DataFrame) -> DataFrame:
    keys = ["digest", "variant"]
    sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "locator")
    groups = fingerprints.groupBy(*keys).agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    return join_aggregates(fingerprints, groups, keys).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("locator") == col("best.locator")).alias("kept"),
        *("digest", "first_id", "locator"),
    )
