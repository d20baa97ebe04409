"""Predict a category for every book."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
)

from lendlake.functions.text import tidy
from lendlake.models import quality
from lendlake.sources import Source, Warehouse, load
from lendlake.sources.scratch import materialize_all

# Vote weight per field. Publishers span many categories, so they have the lowest weight.
_VOTE_WEIGHTS = {"book_title": 0.45, "author": 0.45, "publisher": 0.10}


def predict_book_category(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    held_out_ending: str = "0"
) -> DataFrame:
    """Train on titles, authors and publishers, and predict a category for every book.

    Each normalized field value casts a weighted vote for its most frequent training category.
    Books with no known field value fall back to the most common category. Books whose ISBN ends in
    `held_out_ending` are excluded from training and used to measure accuracy.
    """
    held_out = col("isbn").endswith(held_out_ending)
    books = load(spark, source).books.withColumn("held_out", held_out)
    examples = books.filter(~held_out & col("category").isNotNull())
    votes, class_counts = materialize_all(
        _learn_votes(examples), examples.groupBy("category").count()
    )
    top_category, top_share = class_counts.agg(
        _top_category("count"), F.max("count") / F.sum("count")
    ).first()
    predictions = books.join(_predict_categories(books, votes), "isbn", "left").select(
        "isbn",
        "category",
        "held_out",
        coalesce("winner", lit(top_category)).alias("predicted_category"),
        coalesce("share", lit(top_share)).alias("confidence"),
    )
    is_correct = col("predicted_category").eqNullSafe(col("category"))
    with Warehouse(spark, output).release() as draft:
        predictions = draft.replace("predict_book_category", predictions)
        accuracy = predictions.filter(
            col("held_out") & col("category").isNotNull()
        ).agg(
            count("*").alias("held_out_books"),
            avg(is_correct.cast("double")).alias("accuracy"),
        )
        quality.report(draft, "predict_book_category", accuracy)
    return predictions


def _extract_features(books: DataFrame, *columns: str) -> DataFrame:
    fields = posexplode(array(*map(tidy, _VOTE_WEIGHTS))).alias("field", "value")
    return books.select(*columns, fields).filter(col("value") != "")


def _top_category(score_col: str) -> Column:
    """Aggregate to the category with the highest `score_col`, breaking ties by ascending name."""
    return F.min(struct(-col(score_col), "category"))["category"]


def _learn_votes(examples: DataFrame) -> DataFrame:
    """Compute one vote per field value, weighted by the smoothed share of its top category."""
    weight = lit(list(_VOTE_WEIGHTS.values()))[col("field")]
    confidence = F.max("count") / (F.sum("count") + 1)
    return (
        _extract_features(examples, "category")
        .groupBy("field", "value", "category")
        .count()
        .groupBy("field", "value")
        .agg(
            _top_category("count").alias("category"),
            (weight * confidence).alias("vote"),
        )
        .withColumn("weight", weight)
    )


def _predict_categories(books: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each book's top category (`winner`) and its `share` of the matched fields' weight."""
    return (
        _extract_features(books, "isbn")
        .join(votes, ["field", "value"])
        .repartition("isbn")
        .groupBy("isbn", "category")
        .agg(F.sum("vote").alias("vote"), F.sum("weight").alias("weight"))
        .groupBy("isbn")
        .agg(
            _top_category("vote").alias("winner"),
            (F.max("vote") / F.sum("weight")).alias("share"),
        )
    )
