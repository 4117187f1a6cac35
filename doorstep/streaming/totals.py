"""Running aggregates maintained directly in a table, without using Spark's state store."""

from typing import Any

from pyspark.sql import Column, DataFrame

from doorstep.sources.versioned import VersionedTable


def upsert_aggregates(
    table: VersionedTable,
    updates: DataFrame,
    batch_name: str,
    aggregates: dict[str, Column],
    **metadata: Any
) -> None:
    """Aggregate the materialized ``updates`` with each key's existing row and upsert the result."""
    grouped = table.read(keys=updates).unionByName(updates).groupBy(table.key)
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    table.upsert(grouped.agg(*agg_columns), batch_name, **metadata)
