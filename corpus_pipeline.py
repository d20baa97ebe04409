"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, removes exact and near duplicates, then mixes the remainder to the
target source weights and packs it. Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the
input table directory. Every stage except the last preserves the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession

from lendlake.llm.corpus import read_table, unique_column_name
from lendlake.llm.exact_dedup import drop_exact_duplicates
from lendlake.llm.jaccard_join import drop_near_duplicates
from lendlake.llm.mixing import cyclic_weights, mix_sources
from lendlake.llm.packing import pack_documents
from lendlake.llm.queries import TOXICITY_THRESHOLD, training_labels
from lendlake.llm.toxicity import train_toxicity
from lendlake.sources.scratch import drop_materialized, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on `labels`; keep all if none is labelled."""
    score_col = unique_column_name(docs, "score")
    scored_df = train_toxicity(docs, training_labels(spark, sf_dir)).score(
        docs, score_col
    )
    return scored_df.filter(scored_df[score_col] < TOXICITY_THRESHOLD).drop(score_col)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null, empty and blank texts compare equal."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return whole documents in mixing order, each up to three times; drop those with no words."""
    return mix_sources(docs, cyclic_weights(docs)).documents()


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk every row, including repeats, and pack the chunks into 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = materialize(stage(spark, docs, sf_dir))
        drop_materialized(docs)
        docs = result_df
    return docs
