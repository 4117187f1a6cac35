"""Run the daily pipeline on a data directory's source files, using a scratch lake and warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from doorstep.lake.sandbox import get_archived_export, create_scratch_lake
from doorstep.plans.daily import DailyRun
from doorstep.plans.drill import warehouse_with_outage
from doorstep.sources.scratch import scratch_folder
from doorstep.warehouse.marts import Marts
from doorstep.warehouse.star import Warehouse


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline end to end and return the delivery summary mart."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    _run_daily_pipeline(data_dir, warehouse)
    return Marts(warehouse).delivery_summary()


def daily_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's row count after a daily run recovers from an injected load failure."""
    warehouse = warehouse_with_outage(spark, scratch_folder(spark, "warehouse"))
    return _run_daily_pipeline(data_dir, warehouse).row_counts()


def _run_daily_pipeline(data_dir: str, warehouse: Warehouse) -> DailyRun:
    lake = create_scratch_lake(warehouse.spark)
    run = DailyRun(
        "ad-hoc",
        get_archived_export(data_dir),
        lake,
        warehouse,
        retry_delay=timedelta(0),
    )
    run.run()
    return run
