"""Title co-occurrence and ranking. Titles are matched on the exact text recorded on the loan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, least, struct

from lendlake.operators.cooccurrence import frequent_pairs
from lendlake.operators.pagerank import pagerank
from lendlake.operators.scans import OrderedGroups, last_before
from lendlake.operators.sets import SetFamily, stable_id
from lendlake.sources import Source, load
from lendlake.sources.scratch import materialize


def co_borrowed_titles(
    spark: SparkSession, source: Source, *, min_baskets: int = 3
) -> DataFrame:
    """Find pairs of titles frequently borrowed together, with their support and lift.

    A basket is the set of titles issued to one member by one employee on one day.
    """
    basket_keys = ["issued_member_id", "issued_emp_id", "issued_date"]
    loans = load(spark, source).loans.dropna(subset=[*basket_keys, "issued_book_name"])
    baskets = SetFamily.of(loans.select(struct(*basket_keys), "issued_book_name"))
    titles = baskets.items.select("item_id", struct("item_key", "item_size"))
    title_a = least("about_a", "about_b")
    title_b = greatest("about_a", "about_b")
    support_product = title_a.item_size.cast("double") * title_b.item_size
    return (
        frequent_pairs(baskets, min_baskets)
        .join(titles.toDF("a", "about_a"), "a")
        .join(titles.toDF("b", "about_b"), "b")
        .select(
            title_a.item_key.alias("title_a"),
            title_b.item_key.alias("title_b"),
            col("shared").alias("baskets"),
            title_a.item_size.alias("baskets_a"),
            title_b.item_size.alias("baskets_b"),
            (col("shared") * float(baskets.set_count) / support_product).alias("lift"),
        )
    )


def read_next_rank(
    spark: SparkSession, source: Source, *, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank titles by PageRank over the transitions between each member's consecutive loans."""
    order_cols = ["issued_date", "issued_id"]
    loans = (
        load(spark, source)
        .loans.select(
            "issued_member_id", *order_cols, col("issued_book_name").alias("title")
        )
        .dropna()
    )
    titles = materialize(
        loans.select("title").distinct().withColumn("node", stable_id("title"))
    )
    edges = materialize(
        OrderedGroups.of(
            loans.join(titles, "title").drop("title"), ["issued_member_id"], order_cols
        )
        .scan(source=last_before(col("node")))
        .filter(col("source") != col("node"))
        .groupBy("source", col("node").alias("target"))
        .agg(count("*").alias("weight"))
    )
    return pagerank(titles, edges, steps, damping).drop("node")
