"""Driver attribute history (SCD Type 2), which the insert-only dimension doesn't track.

A window partitioned by driver would send a hot key, such as a placeholder ID found on a third
of all orders, to a single task. To avoid this skew, changes are detected within each driver's time
slots, and only one summary row per slot is sorted per driver.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.structs import explode_structs
from doorstep.functions.text import concat_matching_names
from doorstep.operators.ranking import first_per_group
from doorstep.operators.skew import salt_hot_keys_by_time
from doorstep.sources.scratch import materialize
from doorstep.warehouse.star import DRIVER

_SLOT_KEY = ["driver_id", "slot"]


def build_driver_versions(
    orders: DataFrame, slot_duration: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Build one SCD Type 2 row per run of a driver's orders with equal age, rating and vehicle."""
    orders_with_attributes = orders.dropna(subset=DRIVER.attributes).select(
        "driver_id", "time_ordered", "order_id", *DRIVER.attributes
    )
    salted_orders = salt_hot_keys_by_time(
        orders_with_attributes, "driver_id", "time_ordered", slot_duration
    )
    runs = materialize(_group_runs_within_slots(salted_orders), "runs")
    versioned_runs = runs.join(
        _count_versions_before_slots(runs), _SLOT_KEY
    ).withColumn("version_no", (F.col("versions_before") + F.col("run")).cast("int"))

    # Each run contributes to its own version, and its start bounds the previous one's ``valid_to``.
    null_timestamp = F.lit(None).cast("timestamp")
    own_version = _partial_version_struct(
        F.col("version_no"), F.col("start"), null_timestamp, F.col("orders")
    )
    previous_version = _partial_version_struct(
        F.col("version_no") - 1, null_timestamp, F.col("start"), F.lit(0)
    )
    partial_versions = versioned_runs.select(
        "driver_id",
        *DRIVER.attributes,
        explode_structs([own_version, previous_version]),
    )

    is_own_version = F.col("orders") > 0
    return (
        partial_versions.filter(F.col("version_no") > 0)
        .groupBy("driver_id", "version_no")
        .agg(
            *[
                F.max(F.when(is_own_version, F.col(name))).alias(name)
                for name in DRIVER.attributes
            ],
            F.min("starts").alias("valid_from"),
            F.min("ends").alias("valid_to"),
            F.min("ends").isNull().alias("is_current"),
            F.sum("orders").alias("order_count"),
        )
    )


def find_outdated_drivers(dim_driver: DataFrame, orders: DataFrame) -> DataFrame:
    """Return dimension rows that differ from the driver's latest order with complete attributes."""
    orders_with_attributes = orders.dropna(subset=DRIVER.attributes)
    latest_first = [F.desc("time_ordered"), F.desc("order_id")]
    rename_map = {name: f"latest_{name}" for name in DRIVER.attributes}
    latest_orders = first_per_group(
        orders_with_attributes, ["driver_id"], latest_first
    ).withColumnsRenamed(rename_map)
    change_conditions = {
        old: ~F.col(old).eqNullSafe(F.col(new)) for old, new in rename_map.items()
    }
    comparison_df = dim_driver.join(latest_orders, "driver_id").select(
        "driver_key",
        "driver_id",
        F.col("time_ordered").alias("last_ordered_at"),
        concat_matching_names(change_conditions).alias("changed_columns"),
        *rename_map,
        *rename_map.values(),
    )
    return comparison_df.filter(F.col("changed_columns") != "")


def _group_runs_within_slots(orders: DataFrame) -> DataFrame:
    slot_window = Window.partitionBy(_SLOT_KEY).orderBy("time_ordered", "order_id")
    attributes = F.struct(*DRIVER.attributes)
    is_run_start = ~attributes.eqNullSafe(F.lag(attributes).over(slot_window))
    return (
        orders.withColumn("starts_run", is_run_start.cast("int"))
        .withColumn("run", F.sum("starts_run").over(slot_window))
        .groupBy(*_SLOT_KEY, "run", *DRIVER.attributes)
        .agg(F.min("time_ordered").alias("start"), F.count("*").alias("orders"))
    )


def _count_versions_before_slots(runs: DataFrame) -> DataFrame:
    """For each slot, count the driver's versions that ended before the slot's first run."""
    attributes = F.struct(*DRIVER.attributes)
    slots = runs.groupBy(_SLOT_KEY).agg(
        F.min_by(attributes, "run").alias("opening"),
        F.max_by(attributes, "run").alias("closing"),
        F.max("run").alias("runs"),
    )
    driver_window = Window.partitionBy("driver_id").orderBy("slot")
    continues_previous_version = F.col("opening").eqNullSafe(
        F.lag("closing").over(driver_window)
    )
    slots = slots.withColumn(
        "new_versions", F.col("runs") - continues_previous_version.cast("int")
    )
    versions_before = F.sum("new_versions").over(driver_window) - F.col("runs")
    return slots.select(*_SLOT_KEY, versions_before.alias("versions_before"))


def _partial_version_struct(
    version_no: Column, start_time: Column, end_time: Column, order_count: Column
) -> Column:
    return F.struct(
        version_no.alias("version_no"),
        start_time.alias("starts"),
        end_time.alias("ends"),
        order_count.alias("orders"),
    )
