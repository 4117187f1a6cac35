"""The three operations dashboard reports, each sorted for display."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.numbers import nan_to_null, percent_to_tenth, round_to_tenth
from doorstep.warehouse.star import StarSchema


def orders_by_hour_and_city(star: StarSchema) -> DataFrame:
    fact_agg = star.fact_order.groupBy("zone_key", "date_key").count()
    return (
        star.with_zone_and_date(fact_agg)
        .groupBy("hour", "city")
        .agg(F.sum("count").alias("order_count"))
        .orderBy(F.asc_nulls_last("hour"), "city")
    )


def delivery_time_by_day_and_city(star: StarSchema) -> DataFrame:
    minutes = nan_to_null("delivery_time_min")
    fact_agg = star.fact_order.groupBy("zone_key", "date_key").agg(
        F.sum(minutes).alias("minutes"),
        F.count(minutes).alias("timed"),
        F.count("*").alias("orders"),
    )
    mean_minutes = F.try_divide(F.sum("minutes"), F.sum("timed"))
    return (
        star.with_zone_and_date(fact_agg)
        .groupBy("order_date", "city")
        .agg(
            round_to_tenth(mean_minutes).alias("avg_delivery_time_min"),
            F.sum("orders").alias("order_count"),
        )
        .orderBy("order_date", "city")
    )


def top_restaurants_by_late_orders(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the top restaurants by late order count, not rate. City is from ``dim_restaurant``."""
    fact_agg = star.fact_order.groupBy("restaurant_key").agg(
        F.count_if("is_late").alias("late"), F.count("*").alias("orders")
    )
    return (
        fact_agg.join(star.dim_restaurant, "restaurant_key")
        .groupBy("restaurant_id", "city")
        .agg(
            F.sum("late").alias("late_orders"),
            F.sum("orders").alias("total_orders"),
            percent_to_tenth(F.sum("late"), F.sum("orders")).alias("late_rate_pct"),
        )
        .filter(F.col("late_orders") > 0)
        .orderBy(F.desc("late_orders"), "restaurant_id", "city")
        .limit(limit)
    )
