"""Point-in-time rental prices for issue requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from lendlake.operators.scans import OrderedGroups, last_before
from lendlake.schema import CATALOGUE_OPS
from lendlake.session import union_all
from lendlake.sources import Source, load


def price_at_request(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the rental price in effect at the time of each issue request.

    `price_source` is `change` if the book's latest change as of the request set the price,
    `withdrawn` if it deleted the book, `catalogue` if there was no change yet and `unknown` if the
    book is not catalogued either. The as-of join unions requests and changes into one timeline per
    book, which avoids joining each request to every change for that book.
    """
    tables = load(spark, source)
    requests = tables["issue_requests"].select(
        col("issued_book_isbn").alias("isbn"),
        col("requested_at").alias("moment"),
        lit(True).alias("is_call"),
        "seq",
    )
    changes = (
        tables["book_changes"]
        .filter(col("op").isin(*CATALOGUE_OPS) & col("isbn").isNotNull())
        .select(
            "isbn",
            col("changed_at").alias("moment"),
            lit(False).alias("is_call"),
            "seq",
            struct((col("op") == "delete").alias("withdrawn"), "rental_price").alias(
                "edit"
            ),
        )
    )
    timeline = OrderedGroups.of(
        union_all([requests, changes]).distinct(),
        ["isbn"],
        ["moment", "is_call", "seq"],
    )
    latest_change = col("in_force")
    catalogue_entry = col("listed")
    price_source = (
        when(latest_change["withdrawn"], "withdrawn")
        .when(latest_change.isNotNull(), "change")
        .when(catalogue_entry.isNotNull(), "catalogue")
        .otherwise("unknown")
    )
    price = when(latest_change.isNull(), catalogue_entry["rental_price"]).when(
        ~latest_change["withdrawn"], latest_change["rental_price"]
    )
    return (
        timeline.scan(in_force=last_before(col("edit")))
        .filter("is_call")
        .join(
            tables.books.select("isbn", struct("rental_price").alias("listed")),
            "isbn",
            "left",
        )
        .select(
            "seq",
            col("moment").alias("requested_at"),
            "isbn",
            price_source.alias("price_source"),
            price.alias("rental_price"),
        )
    )
