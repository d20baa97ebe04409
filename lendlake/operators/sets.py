"""Integer-encoded families of sets, such as the titles read by each member."""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, row_number, xxhash64

from lendlake.operators.joins import broadcast_if_small
from lendlake.session import in_parallel
from lendlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)


def stable_id(key: str) -> Column:
    """Generate an integer surrogate key for each row of a table that is unique on `key`.

    The ID is a hash whose low byte enumerates colliding keys, so it is unique, pseudorandom and
    independent of partitioning.
    """
    return _hashed(key) + row_number().over(
        Window.partitionBy(_hashed(key)).orderBy(key)
    )


@dataclass(frozen=True)
class SetFamily:
    """Three materialized tables that let repeated joins shuffle integers instead of strings.

    - `sets`: `set_key`, `set_id`, `set_size`
    - `items`: `item_key`, `item_id`, `item_size` (the number of sets containing the item)
    - `links`: `set_id`, `item_id`, with one row per set and item
    """

    sets: DataFrame
    items: DataFrame
    links: DataFrame
    set_count: int
    entry_count: int
    largest_set: int

    @classmethod
    def of(cls, pairs: DataFrame, known_sets: DataFrame | None = None) -> Self:
        """Build the family from a two-column DataFrame of non-null (set, item) pairs.

        `pairs` may contain duplicates and is scanned three times. If the single-column `known_sets`
        is given, sets not listed in it are excluded.
        """
        spark, pairs = pairs.sparkSession, pairs.toDF("set_key", "item_key")

        def assign_ids(side: str) -> tuple[DataFrame, int]:
            key_col = f"{side}_key"
            keys = (
                pairs.select(key_col)
                .distinct()
                .withColumn(f"{side}_id", stable_id(key_col))
            )
            return materialize_with_metrics(keys, count_if(_has_hash_collision(side)))

        (set_keys, set_collisions), (item_keys, item_collisions) = in_parallel(
            spark, [partial(assign_ids, "set"), partial(assign_ids, "item")]
        )
        links = _with_id(pairs, "set", set_keys, set_collisions)
        links = _with_id(links, "item", item_keys, item_collisions)
        links = links.select("set_id", "item_id").distinct()
        if known_sets is not None:
            excluded = set_keys.join(known_sets.toDF("set_key"), "set_key", "left_anti")
            links = links.join(
                broadcast_if_small(excluded.select("set_id")), "set_id", "left_anti"
            )
        links = materialize(links)

        def compute_sizes(side: str, keys: DataFrame) -> DataFrame:
            sizes = links.groupBy(f"{side}_id").agg(count("*").alias(f"{side}_size"))
            columns = (f"{side}_{suffix}" for suffix in ("key", "size", "id"))
            return sizes.join(keys, f"{side}_id").select(*columns)

        metrics = [count("*"), F.sum("set_size"), F.max("set_size")]
        write_tasks = [
            lambda: materialize_with_metrics(compute_sizes("set", set_keys), *metrics),
            lambda: materialize(compute_sizes("item", item_keys)),
        ]
        (sets, *metric_values), items = in_parallel(spark, write_tasks)
        drop_materialized(set_keys, item_keys)
        return cls(sets, items, links, *(value or 0 for value in metric_values))

    @cached_property
    def entries(self) -> DataFrame:
        """The links with their `set_size` and `item_size`, materialized on first access."""
        enriched_links = self.links.join(self.items, "item_id").join(
            self.sets, "set_id"
        )
        return materialize(
            enriched_links.select("item_size", "item_id", "set_size", "set_id")
        )


def _hashed(key: str) -> Column:
    return xxhash64(key).bitwiseAND(-256)


def _has_hash_collision(side: str) -> Column:
    return col(f"{side}_id") != _hashed(f"{side}_key") + 1


def _with_id(
    pairs: DataFrame, side: str, keys: DataFrame, collision_count: int
) -> DataFrame:
    """Add the set or item ID without shuffling string keys; only hash collisions need a lookup."""
    key_col, id_col = f"{side}_key", f"{side}_id"
    if not collision_count:
        return pairs.withColumn(id_col, _hashed(key_col) + 1)
    joined = pairs.join(
        broadcast_if_small(keys.filter(_has_hash_collision(side))), key_col, "left"
    )
    return joined.withColumn(id_col, coalesce(id_col, _hashed(key_col) + 1))
