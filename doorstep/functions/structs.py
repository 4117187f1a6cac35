"""Helpers for expanding structs into rows and columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_structs(structs: Iterable[Column]) -> Column:
    """Build a ``select`` expression that yields one row per struct, with fields as columns."""
    return F.inline(F.array(*structs))


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns in a ``select``, evaluating it only once.

    The optimizer inlines a regular column's expression into every downstream filter that
    references it, so text would be parsed repeatedly. A generator prevents this inlining.
    """
    return explode_structs([struct])


def aggregate_to_rows(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if ``df`` is empty."""
    return df.agg(F.array(*structs).alias("results")).select(F.inline("results"))
