"""Scratch lakes for ad hoc queries, populated from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.lake.cleansing import curate
from doorstep.lake.jobs import SourceExport
from doorstep.sources.datasets import read_table, table_path
from doorstep.sources.layers import LakePaths, overwrite_partitions
from doorstep.sources.scratch import materialize, scratch_folder


def build_curated_orders(
    spark: SparkSession, data_dir: str, table: str = "raw_orders"
) -> DataFrame:
    """Build curated orders from a raw table without materializing them."""
    return curate(read_table(spark, data_dir, table))


def materialize_curated_orders(
    spark: SparkSession, data_dir: str, table: str = "raw_orders"
) -> DataFrame:
    """Materialize curated orders in a scratch table for queries that read them repeatedly."""
    return materialize(build_curated_orders(spark, data_dir, table), "curated")


def create_scratch_lake(spark: SparkSession) -> LakePaths:
    return LakePaths(scratch_folder(spark, "lake"))


def create_curated_lake(spark: SparkSession, data_dir: str) -> LakePaths:
    """Create a scratch lake with only a partitioned curated layer, built from the raw orders."""
    lake = create_scratch_lake(spark)
    overwrite_partitions(build_curated_orders(spark, data_dir), lake.curated)
    return lake


def get_archived_export(data_dir: str) -> SourceExport:
    """Return a ``SourceExport`` for the archived CSV lines and dispatch log in ``data_dir``."""
    return SourceExport(
        table_path(data_dir, "source_csv_lines"),
        table_path(data_dir, "dispatch_log"),
        "parquet",
    )
