"""Approximate reports based on sketches whose size is independent of the fact table's size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.numbers import is_number
from doorstep.functions.structs import explode_structs
from doorstep.sources.parquet import read_parquet, write_parquet
from doorstep.warehouse.star import StarSchema

_QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2 ** 14 registers give a standard error of 0.8%, in at most 16 kB per sketch.
_SKETCH_PRECISION = 14


def delivery_percentiles(star: StarSchema) -> DataFrame:
    """Compute the approximate p50, p90 and p99 delivery times per city and day."""
    timed_orders = star.with_zone_and_date(
        star.fact_order.filter(is_number("delivery_time_min"))
    )
    quantiles = F.percentile_approx(
        "delivery_time_min", [*_QUANTILES.values()], _QUANTILE_ACCURACY
    )
    return timed_orders.groupBy("city", "order_date").agg(
        F.count("*").alias("order_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def store_daily_activity(star: StarSchema, output_dir: str) -> DataFrame:
    """Write and return HyperLogLog sketches of drivers and restaurants per city and day."""
    path = f"{output_dir}/daily_activity"
    facts = star.with_zone_and_date(star.fact_order)
    daily_activity = facts.groupBy("city", "order_date").agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("driver_key", _SKETCH_PRECISION).alias("drivers"),
        F.hll_sketch_agg("restaurant_key", _SKETCH_PRECISION).alias("restaurants"),
    )
    write_parquet(daily_activity, path, "overwrite")
    return read_parquet(daily_activity.sparkSession, daily_activity.schema, path)


def activity_by_period(daily_activity: DataFrame) -> DataFrame:
    """Estimate daily and monthly active drivers and restaurants by merging the daily sketches."""
    period_starts = {
        "day": F.col("order_date"),
        "month": F.trunc("order_date", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_activity.select("*", explode_structs(periods))
        .groupBy("city", "grain", "period_start")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("active_drivers"),
            F.hll_sketch_estimate(F.hll_union_agg("restaurants")).alias(
                "active_restaurants"
            ),
        )
    )
