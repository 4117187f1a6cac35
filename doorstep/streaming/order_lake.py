"""The lake table of streamed orders, partitioned by date and city, and its compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.functions.times import utc_date
from doorstep.operators.joins import join_null_safe, union_all
from doorstep.sources.layers import (
    PARTITION_COLUMNS,
    decode_city_partition,
    stored_schema,
    encode_city_partition,
)
from doorstep.sources.scratch import materialize
from doorstep.sources.versioned import VersionedTable

TARGET_FILE_BYTES = 128 * 2**20

_FILE_METADATA_SCHEMA = schemas.schema(file_path=schemas.TEXT, file_size=schemas.LONG)


class StreamedOrders:
    """Keeps only each order's latest version in the current files, so reads can prune partitions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = stored_schema(schemas.STREAMED_ORDER)
        self.table = VersionedTable(
            spark, path, schema, ["order_id"], PARTITION_COLUMNS
        )

    def read(self) -> DataFrame:
        return decode_city_partition(self.table.read())

    def add(self, orders: DataFrame, batch_id: str | None = None) -> None:
        """Upsert orders by ``order_id``. Used as a sink for the stitching stream."""
        with_partition_cols = encode_city_partition(
            orders.withColumn("order_date", utc_date("time_ordered"))
        )
        self.table.upsert(with_partition_cols, batch_id)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact the table into fewer files and return a per-partition report.

        A partition's size in bytes determines its number of files, and therefore tasks. The new
        files are committed atomically once all are written, so an interruption loses no data.
        """
        target_file_count = F.least(
            F.ceil(F.sum("file_size") / target_file_bytes), F.count("*")
        )
        partitions = self._files().groupBy(*PARTITION_COLUMNS)
        plan = materialize(
            partitions.agg(
                F.count("*").alias("files_before"),
                target_file_count.alias("files_wanted"),
            ),
            "compaction",
        )
        orders = join_null_safe(self.table.read(), plan, PARTITION_COLUMNS, "left")
        file_index = F.pmod(F.xxhash64("order_id"), "files_wanted")
        self.table.overwrite(orders.repartition(*PARTITION_COLUMNS, file_index))
        return self._compaction_report(plan)

    def _files(self) -> DataFrame:
        """Return each current file's partition values, ``file_path``, ``file_size`` and ``rows``."""
        files = self.table.version.files
        stored = self.table.scan(files)
        if not files:
            stored = stored.withColumn(
                "_metadata", F.lit(None).cast(_FILE_METADATA_SCHEMA)
            )
        file_metadata = stored.select(
            *PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size"
        )
        return file_metadata.groupBy(file_metadata.columns).agg(
            F.count("*").alias("rows")
        )

    def _compaction_report(self, plan: DataFrame) -> DataFrame:
        combined = union_all([self.table.read(), self._files(), plan])
        partition_stats = combined.groupBy(*PARTITION_COLUMNS).agg(
            F.any_value("full_city", True).alias("full_city"),
            F.sum("rows").alias("order_count"),
            F.count_if("is_late").alias("late_orders"),
            F.avg("delivery_time_min").alias("avg_delivery_time_min"),
            F.sum("files_before").alias("files_before"),
            F.count("file_path").alias("files_after"),
        )
        return decode_city_partition(partition_stats.filter(F.col("files_after") > 0))
