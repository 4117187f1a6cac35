"""Sandbox warehouses for ad hoc queries, stored in scratch space."""

from pyspark.sql import SparkSession

from doorstep.sources.scratch import scratch_folder
from doorstep.warehouse.star import Warehouse


def create_sandbox_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse initialized from the star schema in ``data_dir``."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.start_from(data_dir)
    return warehouse
