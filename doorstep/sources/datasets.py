"""Readers for the platform's input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from doorstep import schemas
from doorstep.sources.parquet import read_parquet
from doorstep.sources.topic import FolderTopic

TABLES = {
    "source_csv_lines": schemas.EXPORT_LINE,
    "dispatch_log": schemas.DISPATCH,
    "raw_orders": schemas.RAW_ORDER,
    "raw_orders_next": schemas.RAW_ORDER,
    "raw_orders_text": schemas.RAW_ORDER_TEXT,
    "order_messages": schemas.MESSAGE,
    "dim_restaurant": schemas.DIM_RESTAURANT,
    "dim_driver": schemas.DIM_DRIVER,
    "dim_zone": schemas.DIM_ZONE,
    "dim_date": schemas.DIM_DATE,
    "fact_order": schemas.FACT_ORDER,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, TABLES[name], table_path(data_dir, name))


def retained_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "order_messages"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return retained_topic(spark, data_dir).read(spark)
