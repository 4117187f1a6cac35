"""Fault injection for testing that the daily pipeline recovers from a partial warehouse load."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.sources.versioned import VersionedTable
from doorstep.warehouse.star import FACT_TABLE, Warehouse


class SimulatedOutageError(OSError):
    """An injected write failure used to test recovery."""


class _FailOnceTable(VersionedTable):
    _has_failed = False

    def upsert(self, rows: DataFrame, *args, **kwargs) -> int:
        if not self._has_failed:
            self._has_failed = True
            raise SimulatedOutageError("the fact table cannot be written")
        return super().upsert(rows, *args, **kwargs)


def warehouse_with_outage(spark: SparkSession, root: str) -> Warehouse:
    """Return a warehouse whose first load fails between the dimension and fact table writes."""
    warehouse = Warehouse(spark, root)
    warehouse.tables[FACT_TABLE] = _FailOnceTable(
        spark,
        warehouse.path_of(FACT_TABLE),
        warehouse.facts.schema,
        warehouse.facts.key,
    )
    return warehouse
