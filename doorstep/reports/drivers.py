"""Driver scorecard report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.numbers import nan_to_null
from doorstep.operators.joins import join_null_safe
from doorstep.rules import MAX_MODEL_DISTANCE_KM
from doorstep.sources.scratch import materialize
from doorstep.warehouse.star import StarSchema

_VOLUME_RANK_KEYS = ["vehicle_type", "total_orders"]


def scorecard(star: StarSchema) -> DataFrame:
    """Return each driver's volume, lateness, order value, speed and volume rank by vehicle type."""
    km = F.col("distance_km")
    minutes = nan_to_null("delivery_time_min")
    is_valid_trip = (km <= MAX_MODEL_DISTANCE_KM) & (minutes > 0)
    speed = (
        60 * F.sum(F.when(is_valid_trip, km)) / F.sum(F.when(is_valid_trip, minutes))
    )
    fact_agg = star.fact_order.groupBy("driver_key").agg(
        F.count("*").alias("total_orders"),
        F.count_if("is_late").alias("late_orders"),
        (F.count_if("is_late") / F.count("*")).alias("late_rate"),
        F.sum(nan_to_null("order_amount")).alias("total_amount"),
        speed.alias("speed_kmh"),
    )
    zero_filled_cols = {
        name: F.coalesce(name, F.lit(0))
        for name in ("total_orders", "late_orders", "total_amount")
    }
    drivers = materialize(
        star.dim_driver.select("driver_key", "driver_id", "vehicle_type")
        .join(fact_agg, "driver_key", "left")
        .withColumns(zero_filled_cols)
        .drop("driver_key"),
        "scorecard",
    )
    return join_null_safe(drivers, _volume_ranks(drivers), _VOLUME_RANK_KEYS, "left")


def _volume_ranks(drivers: DataFrame) -> DataFrame:
    """Rank the few distinct order counts to avoid sorting a vehicle type's drivers in one task."""
    volume_window = Window.partitionBy("vehicle_type").orderBy(F.desc("total_orders"))
    preceding_count = F.sum("count").over(volume_window) - F.col("count")
    return (
        drivers.groupBy(_VOLUME_RANK_KEYS)
        .count()
        .select(*_VOLUME_RANK_KEYS, (preceding_count + 1).alias("volume_rank"))
    )
