"""Queries that run each operator on a directory's tables and summarise results for comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from lendlake.llm.corpus import read_table, text_or_empty
from lendlake.llm.exact_dedup import stream_exact_duplicates
from lendlake.llm.jaccard_join import near_duplicate_groups
from lendlake.llm.licence_scan import scan_licences
from lendlake.llm.mixing import cyclic_weights, mix_sources
from lendlake.llm.packing import pack_documents
from lendlake.llm.quality_rules import remove_frequent_lines, text_statistics
from lendlake.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from lendlake.llm.substring_dedup import remove_repeated_substrings
from lendlake.llm.toxicity import train_toxicity
from lendlake.sources.tables import table_path

TOXICITY_THRESHOLD = 0.5

# Notice phrases whose occurrences are counted by `licence_report`.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter.

    A document fails the base rules if it has fewer than ten words, or over 20% of them are in
    repeated n-grams. Otherwise it is kept unless per-source boilerplate removal flags it `depleted`.
    """
    docs = _read_documents(spark, sf_dir, "source").withColumn(
        "counts", text_statistics(text_or_empty())
    )
    cleaned = remove_frequent_lines(docs).select("*", "counts.*")
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return cleaned.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~col("depleted")).alias("kept"),
        *("n_removed_lines", "n_removed_words"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.75)."""
    groups = near_duplicate_groups(_read_documents(spark, sf_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the 20% held-out labels."""
    docs = _read_documents(spark, sf_dir)
    scored = train_toxicity(docs, training_labels(spark, sf_dir)).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows of `labels` that are not held out for model evaluation."""
    return read_table(spark, sf_dir, "labels").filter(~_is_held_out())


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return document segments packed into 1,024-token sequences, with a checksum of their ids."""
    return pack_documents(_read_documents(spark, sf_dir)).select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern secrets, plus all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the id to keep."""
    groups = stream_exact_duplicates(spark, table_path(sf_dir, "documents"))
    digest = col("digest").alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix with weights 1, 2, 3."""
    docs = _read_documents(spark, sf_dir, "source")
    usage = mix_sources(docs, cyclic_weights(docs)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_substring_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's removed byte count and a digest of its remaining text.

    Bytes are removed if they belong to a 100-byte substring that occurred earlier.
    """
    return remove_repeated_substrings(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base phrase positions, licence labels and restriction score."""
    matches = F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES))
    return scan_licences(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(matches).cast("long").alias("n_base"),
        array_min(matches["word"]).alias("first_word"),
        array_max(matches["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def _read_documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text", *columns)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
