"""Late order reports: by restaurant, by weekday and hour, and week over week."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from doorstep.functions.numbers import nan_to_null, percent_to_tenth
from doorstep.operators.ranking import top_per_group
from doorstep.warehouse.star import StarSchema

_WINDOW_DAYS = 7


def worst_late_rates(
    star: StarSchema, limit: int = 10, min_orders: int = 10
) -> DataFrame:
    """Return the restaurants with the highest late rate per city, using the order's city."""
    fact_agg = star.fact_order.groupBy("zone_key", "restaurant_key").agg(
        *_order_counts()
    )
    late_orders = F.col("late_orders")
    total_orders = F.col("total_orders")
    restaurants = (
        fact_agg.join(star.dim_zone, "zone_key")
        .join(star.dim_restaurant.drop("city"), "restaurant_key")
        .groupBy("city", "restaurant_id")
        .agg(F.sum("late").alias("late_orders"), F.sum("orders").alias("total_orders"))
        .filter((total_orders >= min_orders) & (late_orders > 0))
    )
    order_by = [
        (late_orders / total_orders).desc(),
        late_orders.desc(),
        "restaurant_id",
    ]
    return top_per_group(restaurants, ["city"], order_by, limit, "rate_rank").select(
        "city",
        "rate_rank",
        "restaurant_id",
        late_orders,
        total_orders,
        percent_to_tenth(late_orders, total_orders).alias("late_rate_pct"),
    )


def lateness_drill_down(star: StarSchema) -> DataFrame:
    """Roll up orders, lateness and value by city, weekday and hour. ``grain`` names the level."""
    prep_time = nan_to_null("prep_time_min")
    delivery_time = nan_to_null("delivery_time_min")
    fact_agg = star.fact_order.groupBy("zone_key", "date_key").agg(
        *_order_counts(),
        F.sum(prep_time).alias("prep_minutes"),
        F.count(prep_time).alias("preps"),
        F.sum(delivery_time).alias("ride_minutes"),
        F.count(delivery_time).alias("rides"),
        F.sum(nan_to_null("order_amount")).alias("amount"),
    )
    grain = F.lit(["hour", "weekday", "city", "total"])[F.bit_count(F.grouping_id())]
    enriched_df = star.with_zone_and_date(fact_agg)
    rollup_df = enriched_df.rollup("city", "day_of_week", "hour").agg(
        F.sum("orders").alias("order_count"),
        F.sum("late").alias("late_orders"),
        F.try_divide(F.sum("late"), F.sum("orders")).alias("late_rate"),
        F.try_divide(F.sum("prep_minutes"), F.sum("preps")).alias("avg_prep_time_min"),
        F.try_divide(F.sum("ride_minutes"), F.sum("rides")).alias(
            "avg_delivery_time_min"
        ),
        F.sum("amount").alias("total_amount"),
        grain.alias("grain"),
    )
    return rollup_df.select("grain", *rollup_df.drop("grain").columns)


def rolling_late_rate(star: StarSchema) -> DataFrame:
    """Return late rates per city and day for the last seven calendar days and the seven before."""
    fact_agg = star.fact_order.groupBy("zone_key", "date_key").agg(*_order_counts())
    daily_counts = (
        star.with_zone_and_date(fact_agg)
        .groupBy("city", "order_date")
        .agg(F.sum("orders").alias("order_count"), F.sum("late").alias("late_orders"))
    )
    date_window = Window.partitionBy("city").orderBy(F.unix_date("order_date"))
    current_window = date_window.rangeBetween(1 - _WINDOW_DAYS, 0)
    previous_window = date_window.rangeBetween(1 - 2 * _WINDOW_DAYS, -_WINDOW_DAYS)

    def late_rate(window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum("late_orders").over(window), F.sum("order_count").over(window)
        )

    return daily_counts.withColumns(
        {
            "orders_7d": F.sum("order_count").over(current_window),
            "late_rate_7d": late_rate(current_window),
            "previous_late_rate_7d": late_rate(previous_window),
        }
    )


def _order_counts() -> list[Column]:
    return [F.count("*").alias("orders"), F.count_if("is_late").alias("late")]
