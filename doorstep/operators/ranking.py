"""Top-N per group and deduplication helpers that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Ordering = Sequence[Column | str]


def _row_number_in_group(keys: Sequence[str], order_by: Ordering) -> Column:
    # Ids share long prefixes, which makes Spark's sort prefix comparison ineffective.
    # Sorting by their hash first resolves most comparisons on the prefix alone.
    return F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans a filtered ``row_number`` as a window group limit that also runs before the shuffle,
    so each input task emits at most ``limit`` rows per group, regardless of group size.
    """
    return df.withColumn(rank_col, _row_number_in_group(keys, order_by)).filter(
        F.col(rank_col) <= limit
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row of each group, with the pre-shuffle limit of :func:`top_per_group`."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def all_but_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return exactly the rows that :func:`first_per_group` drops.

    Rows are first ranked with the keys salted by input partition id (``_heat``). Only the top row
    of each salted group is then ranked across the whole group; the other rows stay distributed.
    """
    salted_keys = [*keys, "_heat"]
    salted_df = df.withColumn("_heat", F.spark_partition_id())
    ranked_df = salted_df.withColumn(
        "_rank", _row_number_in_group(salted_keys, order_by)
    )
    regrouped_df = ranked_df.withColumn(
        "_heat", F.when(F.col("_rank") > 1, F.col("_heat"))
    )
    reranked_df = regrouped_df.withColumn(
        "_rank", _row_number_in_group(salted_keys, order_by)
    )
    return reranked_df.filter(F.col("_heat").isNotNull() | (F.col("_rank") > 1)).drop(
        "_heat", "_rank"
    )
