"""Title recommendations for members."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from lendlake.models import quality
from lendlake.networks.readers import reading_lists
from lendlake.operators.communities import communities
from lendlake.operators.joins import (
    broadcast_if_small,
    join_aggregates,
    never_broadcast,
)
from lendlake.operators.ranking import top_n_per_group
from lendlake.operators.scans import OrderedGroups, sum_before
from lendlake.operators.sets import SetFamily
from lendlake.session import shuffle_partitions
from lendlake.sources import Source, Warehouse, load
from lendlake.sources.scratch import materialize

# Maximum number of titles per row, for both rankings and member histories.
_PAGE = 512


def recommend_titles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    before: date = date(2024, 7, 1),
    count: int = 10,
    passes: int = 3,
) -> DataFrame:
    """Recommend `count` unread titles to each member, based on loans issued prior to `before`.

    Members are grouped into reading communities. A title's score is its reader count in the
    member's community plus its share of all readers, which breaks ties and provides a fallback when
    the community has too few candidates. A member counts as a hit if they later borrowed a
    recommended title; the quality table compares hits against a global popularity baseline.
    """
    tables = load(spark, source)
    history = reading_lists(
        tables.loans.filter(col("issued_date") < before), tables.members
    )
    assignments, _ = communities(history, passes, min_gain=0)
    titles = _rank_titles_by_popularity(history)
    recommendation_lists = materialize(
        _recommend_titles(history, assignments, titles, count)
    )

    holdout = tables.loans.filter(col("issued_date") >= before).select(
        col("issued_member_id").alias("member_id"),
        col("issued_book_name").alias("title"),
    )
    score = col("readers") + col("item_size") / (history.set_count + 1)
    recommendations = (
        recommendation_lists.select(
            "member_id", posexplode(arrays_zip("suggested", "readers"))
        )
        .select("member_id", (col("pos") + 1).cast("long").alias("place"), "col.*")
        .join(titles, col("suggested") == col("number"))
        .select("member_id", "place", "title", score.alias("score"))
    )
    with Warehouse(spark, output).release() as draft:
        recommendations = draft.replace("recommend_titles", recommendations)
        member_count = lit(history.set_count).cast("long").alias("members")
        quality.report(
            draft,
            "recommend_titles",
            _count_hits(recommendation_lists, titles, holdout).select(
                member_count, "*"
            ),
        )
    return recommendations


def _count_hits(
    recommendation_lists: DataFrame, titles: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return one row counting members with a holdout hit, for both the model and the baseline."""
    metric_to_col = {"hits": "suggested", "baseline_hits": "popular"}
    hit_flags = (
        F.max(array_contains(metric_to_col[name], col("number"))).alias(name)
        for name in metric_to_col
    )
    return (
        join_aggregates(
            holdout.join(titles, "title"), recommendation_lists, "member_id"
        )
        .groupBy("member_id")
        .agg(*hit_flags)
        .agg(*(count_if(name).alias(name) for name in metric_to_col))
    )


def _rank_titles_by_popularity(history: SetFamily) -> DataFrame:
    """Assign each title a zero-based rank, `number`, by descending reader count, then by title."""
    titles = history.items.withColumnRenamed("item_key", "title")
    titles = titles.withColumn("descending", -col("item_size"))
    ordered_titles = OrderedGroups.of(titles, [], ["descending", "title"])
    return materialize(
        ordered_titles.scan(number=sum_before(lit(1))).drop("descending")
    )


def _recommend_titles(
    history: SetFamily, assignments: DataFrame, titles: DataFrame, count: int
) -> DataFrame:
    """Return one row per member with `count` unread title numbers in `suggested` and in `popular`.

    `readers` holds each suggested title's reader count in the member's community. For a member who
    has read n titles, the top n + `count` entries of a ranking (the search `depth`) include `count`
    unread ones, so the cost is linear in the history size. If there are too few titles, the arrays
    are padded with numbers that match no title.
    """
    members = assignments.join(history.sets.drop("set_size"), "set_id").select(
        "set_id",
        col("set_key").alias("member_id"),
        "community",
        (col("set_size") + count).alias("depth"),
    )
    is_multi_page = col("depth") > _PAGE
    page = when(is_multi_page, floor(col("number") / _PAGE)).alias("page")
    history_pages = materialize(
        join_aggregates(history.links.join(titles, "item_id"), members, "set_id")
        .groupBy("member_id", "community", "depth", page)
        .agg(collect_list("number").alias("read"))
    )
    candidates = _single_page_candidates(history_pages, count)
    if history.largest_set + count > _PAGE:
        candidates = candidates.unionByName(
            _multi_page_candidates(history_pages, members.filter(is_multi_page), count)
        )

    def get_reader_count(title_number: Column) -> Column:
        position = array_position("chart", title_number).cast("int")
        return coalesce(get("readers", position - 1), lit(0))

    suggested = F.slice(array_union("unread", "popular"), 1, count)
    return candidates.withColumn("suggested", suggested).select(
        "member_id",
        "suggested",
        transform("suggested", get_reader_count).alias("readers"),
        "popular",
    )


def _count_community_readers(history_pages: DataFrame) -> DataFrame:
    """Count readers per community and title, negated to form the sort key `descending`."""
    reads = history_pages.select("community", explode("read").alias("number"))
    return reads.groupBy("community", "number").agg((-F.count("*")).alias("descending"))


def _collect_top_titles(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Collect the top `count` titles per key into `chart` and `readers` arrays, in rank order."""
    order_cols = ["descending", "number"]
    reader_counts = transform("best.descending", lambda value: -value)
    return (
        top_n_per_group(rows, [key], order_cols, count)
        .groupBy(key)
        .agg(sort_array(collect_list(struct(*order_cols))).alias("best"))
        .select(key, col("best.number").alias("chart"), reader_counts.alias("readers"))
    )


def _single_page_candidates(history_pages: DataFrame, count: int) -> DataFrame:
    """Generate candidates for members whose search depth fits in one page.

    `unread` comes from the community ranking (`chart`) and `popular` from the global ranking.
    """
    depth = col("depth")
    first_pages = _collect_top_titles(
        _count_community_readers(history_pages), "community", _PAGE
    )
    popular = array_except(sequence(lit(0), depth - 1), "read")
    return join_aggregates(
        history_pages.filter(depth <= _PAGE), first_pages, "community"
    ).select(
        "member_id",
        "chart",
        "readers",
        array_except(F.slice("chart", 1, depth.cast("int")), "read").alias("unread"),
        F.slice(popular, 1, count).alias("popular"),
    )


def _multi_page_candidates(
    history_pages: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    """Generate candidates for members whose search depth exceeds one page.

    Each member's rank range is partitioned by page to distribute it across tasks.
    """
    max_rank, page = col("depth") - 1, col("page")
    candidate_ranks = (
        members.withColumn("page", explode(sequence(lit(0), max_rank, lit(_PAGE))))
        .repartition(shuffle_partitions(members.sparkSession), "member_id", page)
        .withColumn(
            "rank", explode(sequence(page, least(page + (_PAGE - 1), max_rank)))
        )
    )
    member_communities = broadcast_if_small(members.select("community").distinct())
    rankings = _count_community_readers(
        history_pages.join(member_communities, "community", "left_semi")
    )
    rankings = OrderedGroups.of(rankings, ["community"], ["descending", "number"])
    read_titles = history_pages.filter(max_rank >= _PAGE).select(
        "member_id", explode("read").alias("number")
    )

    def collect_top_unread(candidates: DataFrame) -> DataFrame:
        unread = candidates.join(
            never_broadcast(read_titles), ["member_id", "number"], "left_anti"
        )
        return _collect_top_titles(unread, "member_id", count)

    community_titles = collect_top_unread(
        candidate_ranks.join(
            rankings.scan(rank=sum_before(lit(1))), ["community", "rank"]
        )
    )
    popular_titles = collect_top_unread(
        candidate_ranks.withColumns({"number": col("rank"), "descending": lit(0)})
    )
    return (
        popular_titles.select("member_id", col("chart").alias("popular"))
        .join(community_titles, "member_id", "left")
        .withColumn("unread", coalesce("chart", array().cast("array<long>")))
    )
