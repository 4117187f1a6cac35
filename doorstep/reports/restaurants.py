"""Restaurant reports: city mismatches, peak kitchen concurrency and district clustering."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.numbers import total
from doorstep.functions.structs import explode_structs
from doorstep.functions.times import time_slot
from doorstep.operators.joins import join_null_safe
from doorstep.operators.proximity import cluster_by_proximity
from doorstep.sources.scratch import materialize
from doorstep.warehouse.star import StarSchema

WALKING_DISTANCE_KM = 1.5


def city_mismatches(star: StarSchema) -> DataFrame:
    """Return restaurants with orders outside their stored (first-seen) city."""
    city_counts = (
        star.fact_order.groupBy("restaurant_key", "zone_key")
        .count()
        .join(star.dim_zone, "zone_key")
        .join(
            star.dim_restaurant.withColumnRenamed("city", "stored_city"),
            "restaurant_key",
        )
        .groupBy("restaurant_id", "stored_city", "city")
        .agg(F.sum("count").alias("orders"))
    )
    orders = F.col("orders")
    stored_city = F.col("stored_city")
    restaurants = city_counts.groupBy("restaurant_id", stored_city).agg(
        F.min_by("city", F.struct(-orders, "city")).alias("main_city"),
        F.sum(orders).alias("total_orders"),
        total(F.when(~stored_city.eqNullSafe(F.col("city")), orders)).alias(
            "mismatched_orders"
        ),
        F.max(orders).alias("main_city_orders"),
    )
    return restaurants.filter(F.col("mismatched_orders") > 0).withColumn(
        "stored_is_main", stored_city.eqNullSafe(F.col("main_city"))
    )


def peak_kitchen_concurrency(
    orders: DataFrame, slot_duration: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return each restaurant's peak concurrent orders in preparation and when it first occurred.

    Concurrency is a running sum of order (+1) and pick-up (-1) events. It is computed within time
    slots first and then across slot totals, which spreads a high-volume restaurant over many tasks.
    """
    valid_orders = orders.filter(
        "restaurant_id IS NOT NULL AND time_picked > time_ordered"
    )
    events = [
        F.struct(F.col(time_col).alias("instant"), F.lit(delta).alias("step"))
        for time_col, delta in (("time_ordered", 1), ("time_picked", -1))
    ]
    load_deltas = (
        valid_orders.select("restaurant_id", explode_structs(events))
        .groupBy("restaurant_id", "instant")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("opened")
        )
        .withColumn("slot", time_slot("instant", slot_duration))
    )

    first_peak_time = F.min_by("instant", F.struct(-F.col("load"), "instant"))
    slot_window = Window.partitionBy("restaurant_id", "slot").orderBy("instant")
    slot_stats = (
        load_deltas.withColumn("load", F.sum("change").over(slot_window))
        .groupBy("restaurant_id", "slot")
        .agg(
            F.sum("change").alias("change"),
            F.sum("opened").alias("opened"),
            F.max("load").alias("load"),
            first_peak_time.alias("instant"),
        )
    )

    restaurant_window = Window.partitionBy("restaurant_id").orderBy("slot")
    load_at_slot_start = F.sum("change").over(restaurant_window) - F.col("change")
    return (
        slot_stats.withColumn("load", F.col("load") + load_at_slot_start)
        .groupBy("restaurant_id")
        .agg(
            F.sum("opened").alias("order_count"),
            F.max("load").alias("peak_orders"),
            first_peak_time.alias("peak_at"),
        )
    )


def assign_districts(
    star: StarSchema, radius_km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Assign restaurants to districts by single-linkage clustering within ``radius_km``.

    The district id is the smallest restaurant id in the cluster. A restaurant with missing or
    invalid coordinates forms its own district.
    """
    clustered_df = cluster_by_proximity(
        star.dim_restaurant, "restaurant_lat", "restaurant_lon", radius_km
    )
    order_counts = star.fact_order.groupBy("restaurant_key").count()
    members = materialize(
        clustered_df.join(order_counts, "restaurant_key", "left").select(
            "restaurant_id",
            "count",
            "group",
            F.when(F.isnull("group"), F.col("restaurant_key")).alias("unlocated_key"),
        ),
        "districts",
    )
    district_keys = ["group", "unlocated_key"]
    district_totals = members.groupBy(district_keys).agg(
        F.min("restaurant_id").alias("district_id"),
        F.count("*").alias("district_restaurants"),
        total("count").alias("district_orders"),
    )
    return join_null_safe(members, district_totals, district_keys, "left").drop(
        "count", *district_keys
    )
