"""Data quality audits that report how the lake job affects, or would affect, the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.geo import is_valid_coordinate, restaurant_id_at
from doorstep.functions.numbers import nan_to_null, total
from doorstep.functions.text import concat_matching_names
from doorstep.lake.cleansing import implausibility_rules
from doorstep.operators.joins import (
    join_null_safe,
    find_rows_with_duplicate_keys,
    union_all,
)
from doorstep.sources.layers import PARTITION_COLUMNS


def find_dispatch_mismatches(exported: DataFrame, dispatch_log: DataFrame) -> DataFrame:
    """Return the order ids with a mismatch between the export and the dispatch log.

    A ``not_dispatched`` order has no timestamps, so cleansing drops it. A ``not_exported`` order
    never reaches the lake. For a ``dispatched_again`` order, ingest keeps one dispatch row.
    """
    sources = {"exported_rows": exported, "dispatch_rows": dispatch_log}
    ids = union_all(
        df.select("order_id", F.lit(1).alias(name)) for name, df in sources.items()
    )
    counts = [F.count(name).alias(name) for name in sources]
    issue = (
        F.when(F.col("dispatch_rows") == 0, "not_dispatched")
        .when(F.col("exported_rows") == 0, "not_exported")
        .when(F.col("dispatch_rows") > 1, "dispatched_again")
    )
    orders = ids.groupBy("order_id").agg(*counts).withColumn("issue", issue)
    return orders.filter("order_id IS NOT NULL AND issue IS NOT NULL")


def find_duplicate_orders(raw: DataFrame) -> DataFrame:
    """Summarize each duplicate order id, distinguishing exact copies from conflicting versions.

    Aggregation runs in stages (by version, then lake partition, then order), so no stage has to
    hold all rows for one id.
    """
    version_counts = (
        find_rows_with_duplicate_keys(raw, "order_id").groupBy(raw.columns).count()
    )
    amount = nan_to_null("order_amount")
    partition_stats = version_counts.groupBy("order_id", *PARTITION_COLUMNS).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    )
    order_stats = partition_stats.groupBy("order_id").agg(
        F.sum("copies").alias("copies"),
        F.sum("versions").alias("versions"),
        F.count("*").alias("lake_partitions"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
    )
    return order_stats.withColumn("conflicting", F.col("versions") > 1)


def find_implausible_orders(curated: DataFrame) -> DataFrame:
    """Return the curated orders that strict cleansing would reject, with their ``reasons``."""
    reasons = concat_matching_names(implausibility_rules()).alias("reasons")
    measures = ["distance_km", "prep_time_min", "delivery_time_min"]
    return curated.select("order_id", *PARTITION_COLUMNS, *measures, reasons).filter(
        "reasons != ''"
    )


def summarize_geo_key_usage(raw: DataFrame) -> DataFrame:
    """Count rows, distinct locations and restaurant id mismatches per coordinate-derived id."""
    lat = F.col("restaurant_lat")
    lon = F.col("restaurant_lon")
    with_geo_id = raw.filter(is_valid_coordinate(lat, lon)).withColumn(
        "geo_id", restaurant_id_at(lat, lon)
    )
    location_counts = with_geo_id.groupBy("geo_id", lat, lon).agg(
        F.count("*").alias("rows"),
        F.count_if(~F.col("restaurant_id").eqNullSafe(F.col("geo_id"))).alias(
            "mismatched"
        ),
    )
    return location_counts.groupBy("geo_id").agg(
        total("rows").alias("order_rows"),
        F.count("*").alias("distinct_points"),
        total("mismatched").alias("mismatched_rows"),
    )


def find_overwrite_conflicts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the orders that a partition overwrite with ``incoming`` would lose or leave stale.

    An order is ``lost`` if its partition is overwritten and it is absent from ``incoming``. It
    leaves a ``stale_copy`` if it moves to another partition and the old one is not overwritten.
    """
    old_partition_columns = ["old_order_date", "old_city"]
    new_partition_columns = ["new_order_date", "new_city"]
    old_keys = existing.select("order_id", *PARTITION_COLUMNS).toDF(
        "order_id", *old_partition_columns
    )
    new_keys = incoming.select("order_id", *PARTITION_COLUMNS).toDF(
        "order_id", *new_partition_columns
    )
    incoming_partitions = (
        new_keys.select(new_partition_columns).distinct().toDF(*old_partition_columns)
    )
    overwritten_partitions = incoming_partitions.withColumn("replaced", F.lit(True))

    joined = old_keys.join(
        new_keys.withColumn("comes_again", F.lit(True)), "order_id", "left"
    )
    joined = join_null_safe(
        joined, overwritten_partitions, old_partition_columns, "left"
    )
    issue = F.when(F.col("replaced"), "lost").otherwise("stale_copy")
    return joined.filter(
        F.col("replaced").isNull() != F.col("comes_again").isNull()
    ).select(
        "order_id", issue.alias("issue"), *old_partition_columns, *new_partition_columns
    )
