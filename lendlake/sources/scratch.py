"""Scratch storage in the cluster's shared checkpoint directory.

Results that a job reuses or builds on iteratively are materialized there as tables. This truncates
their lineage, tolerates executor loss and gives the planner accurate size estimates.
"""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lendlake.session import in_parallel
from lendlake.sources import files

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then works in the folder that the environment
    variable `LENDLAKE_SCRATCH` names, or else below its `spark.sql.warehouse.dir`.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    return os.environ.get("LENDLAKE_SCRATCH", default_dir)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no configured location."""
    return f"{shared_folder(spark)}/lendlake/{prefix}-{uuid4().hex}"


def intermediate_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, deleted no later than application exit."""
    parent = files.temporary_folder(
        spark, f"{shared_folder(spark)}/lendlake/intermediate"
    )
    path = f"{parent}/{uuid4().hex}"
    _scoped_paths.get([]).append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to an `intermediate_folder` and read it back."""
    spark = rows.sparkSession
    path = intermediate_folder(spark)
    # Dictionary encoding would shrink the files and make the planner underestimate the data size.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return in_parallel(dfs[0].sparkSession, [partial(materialize, df) for df in dfs])


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized DataFrame followed by aggregate metrics observed in the same pass."""
    observation = Observation()
    names = [f"figure_{index}" for index in range(len(metrics))]
    aliased_metrics = [
        metric.alias(name) for metric, name in zip(metrics, names, strict=True)
    ]
    materialized_df = materialize(rows.observe(observation, *aliased_metrics))
    values = observation.get
    return materialized_df, *(values[name] for name in names)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            files.remove_temporary(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track intermediate tables written inside the block and delete them on exit."""
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            files.remove_temporary(spark, path)
