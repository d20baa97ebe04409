"""Member similarity and community detection based on borrowed titles."""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct, when, zeroifnull

from lendlake.operators.communities import communities
from lendlake.operators.joins import join_aggregates
from lendlake.operators.set_similarity import similar_sets
from lendlake.operators.sets import SetFamily
from lendlake.sources import Source, load
from lendlake.sources.scratch import materialize_all

log = logging.getLogger(__name__)


def reading_lists(loans: DataFrame, members: DataFrame) -> SetFamily:
    """Build the set of borrowed titles for each known member."""
    reads = loans.select("issued_member_id", "issued_book_name").dropna()
    return SetFamily.of(reads, known_sets=members.select("member_id"))


def similar_readers(
    spark: SparkSession,
    source: Source,
    *,
    min_similarity: float = 0.5,
    min_titles: int = 5,
) -> DataFrame:
    """Find all pairs of members with similar reading histories.

    `similarity` is the Jaccard similarity (intersection over union) of their title sets.
    """
    tables = load(spark, source)
    history = reading_lists(tables.loans, tables.members)
    member_lookup = history.sets.select("set_id", "set_key")
    return (
        similar_sets(
            history, Fraction(min_similarity).limit_denominator(10_000), min_titles
        )
        .join(member_lookup.toDF("a", "name_a"), "a")
        .join(member_lookup.toDF("b", "name_b"), "b")
        .select(
            least("name_a", "name_b").alias("member_a"),
            greatest("name_a", "name_b").alias("member_b"),
            col("shared").alias("shared_titles"),
            (col("shared") / col("either")).alias("similarity"),
        )
    )


def reader_communities(
    spark: SparkSession, source: Source, *, max_passes: int = 8, min_gain: float = 0.01
) -> DataFrame:
    """Assign each member with at least one loan to a community based on shared titles.

    A community is identified by its minimum member id. `signature_title` is the title whose reader
    count in the community most exceeds the expected count, making it the best one to stock.
    `titles` counts the member's distinct titles, and `shared_titles` counts those also read by
    another member of the community.
    """
    tables = load(spark, source)
    history = reading_lists(tables.loans, tables.members)
    assignments, modularity = communities(history, max_passes, min_gain)
    log.info("reader communities reach a modularity of %.3f", modularity)

    members = assignments.join(history.sets.drop("set_size"), "set_id")
    community_stats = members.groupBy("community").agg(
        F.min("set_key").alias("community_id"),
        count("*").alias("community_size"),
        F.sum("set_size").alias("volume"),
    )
    sole_reader_id = when(count("*") == 1, F.min("set_id"))
    community_stats, reader_counts = materialize_all(
        community_stats,
        history.links.join(assignments.drop("set_size"), "set_id")
        .groupBy("community", "item_id")
        .agg(count("*").alias("readers"), sole_reader_id.alias("set_id")),
    )
    expected_readers = col("item_size") * (col("volume") / max(history.entry_count, 1))
    signatures = (
        reader_counts.join(community_stats.select("community", "volume"), "community")
        .join(history.items, "item_id")
        .groupBy("community")
        .agg(
            F.min(struct(expected_readers - col("readers"), "item_key")).alias(
                "signature"
            )
        )
        .join(community_stats, "community")
    )
    unshared_counts = (
        reader_counts.filter(col("readers") == 1).groupBy("set_id").count()
    )
    return join_aggregates(
        members.join(unshared_counts, "set_id", "left"), signatures, "community"
    ).select(
        col("set_key").alias("member_id"),
        "community_id",
        "community_size",
        col("signature.item_key").alias("signature_title"),
        col("set_size").alias("titles"),
        (col("set_size") - zeroifnull("count")).alias("shared_titles"),
    )
