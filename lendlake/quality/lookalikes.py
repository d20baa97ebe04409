"""Fuzzy matching of book titles and entity resolution for members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from lendlake.functions.text import tidy
from lendlake.operators.components import connected_components
from lendlake.operators.edit_distance import edit_distance_self_join
from lendlake.operators.joins import join_aggregates
from lendlake.sources import Source, load
from lendlake.sources.scratch import materialize


def near_duplicate_titles(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Find title pairs by the same author within edit distance `max_edits` after normalization.

    All matching pairs are found, regardless of title length or the number of titles per author.
    """
    titles = materialize(
        load(spark, source)
        .books.dropna(subset=["author", "book_title"])
        .groupBy(col("author").alias("group"), "book_title")
        .agg(count("*").alias("copies"))
        .withColumn("text", tidy("book_title"))
    )
    is_ordered = col("a.book_title") < col("b.book_title")
    first = when(is_ordered, col("a")).otherwise(col("b"))
    second = when(is_ordered, col("b")).otherwise(col("a"))
    return edit_distance_self_join(titles, max_edits).select(
        col("a.group").alias("author"),
        first["book_title"].alias("title_a"),
        second["book_title"].alias("title_b"),
        "distance",
        first["copies"].alias("copies_a"),
        second["copies"].alias("copies_b"),
    )


def member_identity_clusters(
    spark: SparkSession, source: Source, *, max_edits: int = 1
) -> DataFrame:
    """Cluster member records of the same person, allowing for typos and address changes.

    Two members are linked if they ever shared a normalized address and their normalized names are
    within edit distance `max_edits`. Each cluster is a connected component, identified by its
    lowest member id. Exact matches on name and address are linked to their lowest member id rather
    than pairwise, and only that representative is fuzzy-matched against other names.
    """
    tables = load(spark, source)
    names = tables.members.select("member_id", tidy("member_name").alias("text"))
    address_columns = ["member_id", tidy("member_address").alias("group")]
    member_addresses = materialize(
        tables.members.select(*address_columns)
        .union(tables["address_changes"].select(*address_columns))
        .distinct()
        .join(names, "member_id")
        .filter((col("group") != "") & (col("text") != ""))
    )
    match_keys = ["group", "text"]
    representatives = materialize(
        member_addresses.groupBy(*match_keys).agg(F.min("member_id").alias("first_id"))
    )
    exact_edges = join_aggregates(member_addresses, representatives, match_keys).select(
        col("first_id").alias("a"), col("member_id").alias("b")
    )
    fuzzy_edges = edit_distance_self_join(representatives, max_edits).select(
        "a.first_id", "b.first_id"
    )
    clusters = connected_components(
        exact_edges.union(fuzzy_edges).filter(col("a") != col("b"))
    )
    return tables.members.join(
        clusters, col("member_id") == col("node"), "left"
    ).select(
        "member_id",
        coalesce("component", "member_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
