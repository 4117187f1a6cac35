"""Read and write data lake layers as Parquet, unpartitioned or partitioned by date and city."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep import schemas
from doorstep.functions.text import empty_to_null
from doorstep.operators.joins import join_null_safe, union_all
from doorstep.session import MICROSECOND_PARQUET, session_settings
from doorstep.sources.files import Folder
from doorstep.sources.parquet import read_parquet, rebalance, write_parquet
from doorstep.sources.scratch import materialize, materialize_with_count

PARTITION_COLUMNS = ("order_date", "city")
# Write timestamp of a row in a partitioned layer. Identifies the stale row of a duplicated order.
WRITTEN_AT = "written_at"

# File names are limited to 255 bytes, and escaping can triple the length of a city name.
_MAX_CITY_PARTITION_BYTES = 80
# The partition value that Spark reserves for null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Each partition writes a file regardless of its size, so even a small batch needs all cores.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    **MICROSECOND_PARQUET,
}


@dataclass(frozen=True)
class LakePaths:
    """Paths of the layers under a data lake root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def cleansed(self) -> str:
        return f"{self.root}/cleansed"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def streamed(self) -> str:
        """Path of streamed orders, separate from ``curated`` because they have fewer columns."""
        return f"{self.root}/curated_streaming"


def write_layer(df: DataFrame, path: str) -> int:
    """Overwrite an unpartitioned layer and return its row count."""
    with session_settings(df.sparkSession, MICROSECOND_PARQUET):
        return write_parquet(df, path, "overwrite")


def overwrite_partitions(orders: DataFrame, path: str) -> int:
    """Dynamically overwrite only the date and city partitions present in ``orders``."""
    if WRITTEN_AT not in orders.columns:
        orders = orders.withColumn(WRITTEN_AT, F.current_timestamp())
    with session_settings(orders.sparkSession, _PARTITIONED_WRITE_SETTINGS):
        return write_parquet(
            rebalance(encode_city_partition(orders), PARTITION_COLUMNS),
            path,
            "overwrite",
            PARTITION_COLUMNS,
            partitionOverwriteMode="dynamic",
        )


def merge_partitions(orders: DataFrame, path: str) -> int:
    """Upsert ``orders`` into a partitioned layer by order id, retaining all other orders.

    Use this instead of :func:`overwrite_partitions` for batches that cover only part of a day.
    An order whose date or city changed is removed from its old partition, which requires one scan
    of the existing ids. Spark overwrites only the partitions it writes to, so a partition that
    becomes empty gets a placeholder row with a null id.
    """
    spark = orders.sparkSession
    if not Folder(spark, path).exists():
        return overwrite_partitions(orders, path)
    existing = read_partitions(spark, schema_with_written_at(orders.schema), path)
    superseded = existing.join(orders, "order_id", "left_semi")
    incoming = orders.withColumns(
        {"city": empty_to_null(F.col("city")), WRITTEN_AT: F.current_timestamp()}
    )
    affected_partitions = materialize(
        _distinct_partitions(incoming, superseded), "partitions"
    )
    candidates = existing.filter(_date_range_filter(affected_partitions))
    affected_rows = join_null_safe(
        candidates, affected_partitions, PARTITION_COLUMNS, "left_semi"
    )
    retained = materialize(
        affected_rows.join(orders, "order_id", "left_anti"), "kept-orders"
    )
    placeholders, placeholder_count = materialize_with_count(
        affected_partitions.subtract(_distinct_partitions(incoming, retained)),
        "emptied-partitions",
    )
    return (
        overwrite_partitions(union_all([incoming, retained, placeholders]), path)
        - placeholder_count
    )


def read_partitions(
    spark: SparkSession,
    schema: StructType,
    path: str,
    city: str | None = None,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Read a partitioned layer, pruning partitions by ``city`` and the ``dates`` range."""
    df = read_parquet(spark, stored_schema(schema), path).filter(
        F.isnotnull("order_id")
    )
    if city is not None:
        df = df.filter(F.col("city") == _city_partition_value(F.lit(city)))
    if dates is not None:
        df = df.filter(F.col("order_date").between(*dates))
    return decode_city_partition(df)


def schema_with_written_at(schema: StructType) -> StructType:
    return schemas.schema(schema, **{WRITTEN_AT: schemas.TIMESTAMP})


def stored_schema(schema: StructType) -> StructType:
    """Return the schema produced by :func:`encode_city_partition`."""
    return schemas.schema(schema, full_city=schemas.TEXT)


def encode_city_partition(orders: DataFrame) -> DataFrame:
    """Encode ``city`` as a safe partition value, so that no value can fail a write.

    An empty city becomes null. A value that is unsafe as a folder name is replaced by its SHA-256
    hash, and the original is stored in ``full_city``, which is null for all other rows.
    """
    city = F.col("city")
    return orders.withColumns(
        {
            "city": _city_partition_value(city),
            "full_city": F.when(_is_unsafe_partition_value(city), city),
        }
    )


def decode_city_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("city", F.coalesce("full_city", "city")).drop("full_city")


def _distinct_partitions(*dfs: DataFrame) -> DataFrame:
    return union_all(df.select(*PARTITION_COLUMNS) for df in dfs).distinct()


def _date_range_filter(partitions: DataFrame) -> Column:
    min_date, max_date = partitions.agg(
        F.min("order_date"), F.max("order_date")
    ).first()
    return F.col("order_date").between(min_date, max_date)


def _is_unsafe_partition_value(city: Column) -> Column:
    return (F.octet_length(city) > _MAX_CITY_PARTITION_BYTES) | (
        (city == _NULL_PARTITION_VALUE) | city.contains("\0")
    )


def _city_partition_value(city: Column) -> Column:
    return F.when(_is_unsafe_partition_value(city), F.sha2(city, 256)).otherwise(
        empty_to_null(city)
    )
