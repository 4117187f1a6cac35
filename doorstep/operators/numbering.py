"""Consecutive, globally ordered row numbers without a single-partition sort of a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.sources.scratch import materialize

ROWS_PER_RANGE = 100_000


def add_row_numbers(
    df: DataFrame,
    row_count: int,
    order_by: Sequence[str],
    name: str,
    after: int = 0,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add a row number column ``name``, starting at ``after + 1`` and ordered by ``order_by``.

    ``df`` should be materialized, as it may be read twice. Each range partition is sorted and
    numbered independently, then offset by the row count of the preceding partitions. The
    partitioned data is also materialized, because the sampled range boundaries could change on
    recomputation. Only one summary row per partition is collected to the driver.
    """
    if row_count <= rows_per_range:
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(name, F.monotonically_increasing_id() + after + 1)

    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        ),
        "numbering",
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )

    offsets = [0] * (max(row["_range"] for row in partition_stats) + 1)
    next_number = after + 1
    for partition_id, first_id, partition_size in sorted(partition_stats):
        offsets[partition_id] = next_number - first_id
        next_number += partition_size

    offset = F.lit(offsets).cast("array<bigint>")[F.col("_range")]
    return partitioned_df.withColumn(name, F.col("_id") + offset).drop("_range", "_id")
