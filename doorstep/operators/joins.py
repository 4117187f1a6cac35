"""Join and union helpers that handle nulls and data skew.

No broadcast hints are used. Spark broadcasts a side when its measured size allows, and
otherwise shuffles and lets adaptive query execution (AQE) split skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    key_aliases = {key: f"_other_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` grouped by ``on``. Null keys never match.

    A plain join would reuse the aggregation's shuffle, and AQE splits a skewed partition only when
    both sides were shuffled for the join itself. Null-safe keys force a new shuffle of the lookup.
    """
    for key in on:
        lookup_df = lookup_df.filter(F.col(key).isNotNull())
    return join_null_safe(df, lookup_df, on, how)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` that occur in more than one row."""
    key_counts = df.dropna(subset=key).groupBy(key).count()
    return key_counts.filter(F.col("count") > 1).select(key)


def find_rows_with_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate ``key``, detected by aggregating only the key column."""
    return join_skewed_lookup(df, find_duplicate_keys(df, key), [key], "left_semi")
