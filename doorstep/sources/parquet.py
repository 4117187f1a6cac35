"""Parquet reads with an explicit schema, and writes that report their row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet as ``schema``. Timestamps without a time zone are interpreted as UTC."""
    if not paths:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(schema.names)
    )


def rebalance(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for writing, so a small partition uses one task and a large one is split."""
    return rows.hint("rebalance", *partition_by)


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    counting: Column | bool = True,
    **options: str,
) -> int:
    """Write Parquet and return the number of rows matching ``counting`` (all rows by default)."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count_if(F.lit(counting)).alias("rows"))
    observed_df.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(
        path
    )
    return observation.get["rows"]
