"""Member segmentation by category preference."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from lendlake.models import quality
from lendlake.operators.loans import with_book, with_member
from lendlake.operators.scans import OrderedGroups, sum_before
from lendlake.schema import NUMBER, TEXT, columns
from lendlake.session import in_parallel
from lendlake.sources import Source, Warehouse, load
from lendlake.sources.scratch import (
    intermediate_folder,
    materialize,
    materialize_with_metrics,
)

_STARTS = 3
_MEMBERS_PER_PARTITION = 100_000


def member_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    segments: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster borrowers into at most `segments` groups by their share of loans in each category.

    Runs k-means on sparse vectors over all categories. Centroids are written to `segment_centres`,
    and `distance` is the Euclidean distance from each member to their centroid.
    """
    tables = load(spark, source)
    category_counts = materialize(
        with_book(tables.loans, tables.books.dropna(subset="category"), "category")
        .groupBy("issued_member_id", "category")
        .count()
        .transform(with_member, tables.members, how="left_semi")
        .withColumnRenamed("issued_member_id", "member_id")
    )
    assignments = materialize(_cluster_members(category_counts, segments, seed))
    profiles = category_counts.join(assignments, "member_id").withColumn(
        "own", col("count") / col("loans")
    )
    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("members"))
    centroids = (
        profiles.groupBy("segment", "category")
        .agg(F.sum("own").alias("share"))
        .join(segment_sizes, "segment")
        .withColumn("share", col("share") / col("members"))
    )
    with Warehouse(spark, output).release() as draft:
        centroids = draft.replace("segment_centres", centroids)
        result = draft.replace(
            "member_segments", _compute_distances(profiles, centroids)
        )
        inertia = F.sum(col("distance") ** 2).alias("squared_distances")
        quality.report(
            draft, "member_segments", result.agg(F.count("*").alias("members"), inertia)
        )
    return result


def _compute_distances(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each member's Euclidean distance to their centroid.

    The squared distance is the centroid's squared norm plus a correction for each of the member's
    nonzero categories.
    """
    member_share = col("own")
    centroid_share = col("share")
    # One row per segment, so safe to broadcast.
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(centroid_share * centroid_share).alias("length")
    )
    distance = sqrt(greatest(col("length") + col("correction"), lit(0.0)))
    return (
        profiles.join(centroids, ["segment", "category"])
        .groupBy("member_id", "loans", "segment")
        .agg(
            F.sum(member_share * (member_share - 2 * centroid_share)).alias(
                "correction"
            )
        )
        .join(broadcast(squared_norms), "segment")
        .select("member_id", "loans", "segment", distance.alias("distance"))
    )


def _build_profiles(category_counts: DataFrame) -> tuple[DataFrame, int]:
    """Return `(member_id, loans, features)` rows and their count from per-category loan counts."""
    ordered_categories = OrderedGroups.of(
        category_counts.select("category").distinct(), [], ["category"]
    )
    category_index, num_categories = materialize_with_metrics(
        ordered_categories.scan(index=sum_before(lit(1))), F.count("*")
    )
    entries = sort_array(collect_list(struct("index", "count")))
    # Match Spark's storage layout for a sparse vector.
    vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(num_categories).cast("int").alias("size"),
        col("entries.index").cast("array<int>").alias("indices"),
        transform("entries.count", lambda count: count / col("loans")).alias("values"),
    )
    path = intermediate_folder(category_counts.sparkSession)
    (
        category_counts.join(category_index, "category")
        .groupBy("member_id")
        .agg(F.sum("count").alias("loans"), entries.alias("entries"))
        .select("member_id", "loans", vector.alias("features"))
        .write.parquet(path)
    )
    schema = columns(member_id=TEXT, loans=NUMBER, features=VectorUDT())
    profiles = category_counts.sparkSession.read.schema(schema).parquet(path)
    return profiles, profiles.count()


def _cluster_members(category_counts: DataFrame, segments: int, seed: int) -> DataFrame:
    """Return `(member_id, loans, segment)` assignments from loan counts by member and category."""
    profiles, member_count = _build_profiles(category_counts)
    # k-means initialization depends on row position, so partitioning and row order must be
    # determined by the data alone.
    num_partitions = member_count // _MEMBERS_PER_PARTITION + 1
    profiles = profiles.repartition(num_partitions, "member_id").sortWithinPartitions(
        "member_id"
    )
    if member_count and segments > 1:
        profiles = _fit_best_kmeans(profiles, segments, seed).transform(profiles)
    else:
        profiles = profiles.withColumn("prediction", lit(0))
    return profiles.select(
        "member_id", "loans", col("prediction").cast("long").alias("segment")
    )


def _fit_best_kmeans(profiles: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model across several seeds, as k-means can hit a poor local optimum."""
    # The block solver fails when there are fewer distinct profiles than segments.
    estimators = (
        KMeans(k=segments, seed=seed + n, tol=0.01, solver="row")
        for n in range(_STARTS)
    )
    models = in_parallel(
        profiles.sparkSession,
        [partial(estimator.fit, profiles) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)
