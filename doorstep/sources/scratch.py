"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doorstep.sources.files import Folder
from doorstep.sources.parquet import read_parquet

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="doorstep-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new scratch folder under :func:`shared_root`.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    root = Folder(spark, shared_root(spark))
    name = root.new_name(f"doorstep-{label}")
    if scope := _current_scope.get():
        scope.callback(root.remove_own, name)
    else:
        root.remove_own_at_exit(name)
    return root.path_of(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, and the result survives executor loss. Downstream plans can prune
    the table's columns and use its actual size to choose a join strategy.
    """
    path = f"{scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)


def materialize_with_metrics(
    df: DataFrame, label: str, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df, label), observation.get


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(
        df, label, {"rows": F.count("*")}
    )
    return materialized_df, metrics["rows"]
