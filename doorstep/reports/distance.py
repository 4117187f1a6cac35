"""Trip distance reports: outlier profiling, sigma clipping and the effect on delivery time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.numbers import is_finite, is_number, nan_to_null
from doorstep.operators.joins import union_all
from doorstep.operators.ranking import top_per_group
from doorstep.rules import IMPLAUSIBLE_DISTANCE_KM, MAX_MODEL_DISTANCE_KM
from doorstep.sources.scratch import materialize, materialize_with_metrics
from doorstep.warehouse.star import StarSchema


def outlier_profile(facts: DataFrame) -> DataFrame:
    """Return a one-row summary of trips that are implausibly long or exceed the model cutoff."""
    distance = nan_to_null("distance_km")
    is_implausible = distance > IMPLAUSIBLE_DISTANCE_KM
    exceeds_cutoff = distance > MAX_MODEL_DISTANCE_KM
    affected_restaurant = F.when(is_implausible, F.col("restaurant_key"))

    def percent_matching(condition: Column) -> Column:
        return F.try_divide(100 * F.count_if(condition), F.count(distance))

    return facts.agg(
        F.count("*").alias("total_rows"),
        F.count(distance).alias("measured_rows"),
        F.max(distance).alias("max_distance_km"),
        F.count_if(is_implausible).alias("over_500_rows"),
        percent_matching(is_implausible).alias("over_500_pct"),
        F.count_distinct(affected_restaurant).alias("over_500_restaurants"),
        F.count_if(exceeds_cutoff).alias("over_20_rows"),
        percent_matching(exceeds_cutoff).alias("over_20_pct"),
    )


def trimmed_distances(
    star: StarSchema, num_stddevs: float = 3, max_iterations: int = 30
) -> DataFrame:
    """Return per-city distance statistics after removing outliers by iterative sigma clipping.

    The retained values always form an interval, so no rows are rewritten: each iteration is one
    aggregation over the distances joined to per-city statistics. Those statistics also show whether
    the next iteration would remove any rows, so cities are skipped once they converge.
    """
    distance = F.col("distance_km")
    min_km = F.col("min_km")
    max_km = F.col("max_km")
    valid_trips = star.fact_order.filter(is_finite(distance)).join(
        star.dim_zone, "zone_key"
    )
    distances = materialize(valid_trips.select("city", distance), "distances")

    def is_inlier(value: Column) -> Column:
        return F.abs(value - F.col("mean_km")) <= num_stddevs * F.col("stddev_km")

    has_outliers = (min_km < max_km) & ~(is_inlier(min_km) & is_inlier(max_km))
    history, inliers = [], distances
    for iteration in range(max_iterations + 1):
        city_stats, metrics = materialize_with_metrics(
            _distance_statistics(inliers),
            "trimming",
            {"unsettled": F.count_if(has_outliers)},
        )
        history.append(city_stats.withColumn("rounds", F.lit(iteration)))
        if not metrics["unsettled"]:
            break
        unconverged_df = distances.join(city_stats.filter(has_outliers), "city")
        inliers = unconverged_df.filter(
            distance.between(min_km, max_km) & is_inlier(distance)
        )

    history_df = union_all(history)
    return history_df.groupBy("city").agg(
        F.max("rounds").alias("rounds"),
        F.min("kept_rows").alias("kept_rows"),
        (F.max("kept_rows") - F.min("kept_rows")).alias("removed_rows"),
        *[
            F.max_by(name, "rounds").alias(name)
            for name in ("mean_km", "stddev_km", "max_km")
        ],
    )


def time_by_distance_fit(star: StarSchema) -> DataFrame:
    """Fit a least-squares regression of delivery time on distance per city and vehicle type."""
    minutes = F.col("delivery_time_min")
    km = F.col("distance_km")
    trips = (
        star.fact_order.filter((km <= MAX_MODEL_DISTANCE_KM) & is_number(minutes))
        .join(star.dim_zone, "zone_key")
        .join(star.dim_driver, "driver_key")
    )
    km_varies = F.min(km) < F.max(km)
    minutes_vary = F.min(minutes) < F.max(minutes)
    correlation = F.try_divide(
        F.covar_pop(minutes, km), F.stddev_pop(minutes) * F.stddev_pop(km)
    )
    return trips.groupBy("city", "vehicle_type").agg(
        F.count("*").alias("order_count"),
        F.when(km_varies, F.regr_slope(minutes, km)).alias("minutes_per_km"),
        F.when(km_varies, F.regr_intercept(minutes, km)).alias("base_minutes"),
        F.when(km_varies & minutes_vary, correlation).alias("correlation"),
    )


def scatter_sample(star: StarSchema, max_per_stratum: int = 100) -> DataFrame:
    """Return a weighted sample stratified by city and lateness, capped at ``max_per_stratum``.

    Points are selected by the MD5 hash of their order id, so the sample is deterministic.
    """
    strata_cols = ["city", "is_late"]
    point_cols = ["order_id", "distance_km", "delivery_time_min"]
    facts = star.fact_order.join(star.dim_zone, "zone_key")
    points = facts.select(*strata_cols, *point_cols).dropna().distinct()
    sample_df = top_per_group(
        points, strata_cols, [F.md5("order_id"), *point_cols], max_per_stratum, "draw"
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(max_per_stratum))
    weights = points.groupBy(strata_cols).agg(weight.alias("weight"))
    return sample_df.join(weights, strata_cols).drop("draw")


def _distance_statistics(distances: DataFrame) -> DataFrame:
    return distances.groupBy("city").agg(
        F.count("*").alias("kept_rows"),
        F.avg("distance_km").alias("mean_km"),
        F.stddev_pop("distance_km").alias("stddev_km"),
        F.min("distance_km").alias("min_km"),
        F.max("distance_km").alias("max_km"),
    )
