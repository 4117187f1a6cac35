"""Report queries over the star schema stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.lake.sandbox import build_curated_orders
from doorstep.reports import dashboard, distance, lateness, restaurants, sketches
from doorstep.reports.attribution import fit_delay_effects
from doorstep.reports.drivers import scorecard
from doorstep.sources.datasets import read_table
from doorstep.sources.scratch import scratch_folder
from doorstep.warehouse.star import read_star


def report_orders_by_hour_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count per hour of day and city."""
    return dashboard.orders_by_hour_and_city(read_star(spark, data_dir))


def report_avg_time_by_day_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delivery time, to one decimal place, and order count per day and city."""
    return dashboard.delivery_time_by_day_and_city(read_star(spark, data_dir))


def report_top_late_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten restaurants with the most late orders, along with their late rates."""
    return dashboard.top_restaurants_by_late_orders(read_star(spark, data_dir))


def report_top_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top ten restaurants by late rate, among those with at least ten orders."""
    return lateness.worst_late_rates(read_star(spark, data_dir))


def lateness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, lateness and value by city, weekday and hour, with subtotals and a total."""
    return lateness.lateness_drill_down(read_star(spark, data_dir))


def city_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rolling seven-day late rate alongside the previous week's."""
    return lateness.rolling_late_rate(read_star(spark, data_dir))


def distance_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile distance outliers from bad coordinates and rows over the 20 km model cutoff."""
    return distance.outlier_profile(read_table(spark, data_dir, "fact_order"))


def distance_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sigma-clipped distance statistics per city, to validate the 20 km cutoff."""
    return distance.trimmed_distances(read_star(spark, data_dir))


def distance_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-on-distance intercept, slope and correlation per city and vehicle type."""
    return distance.time_by_distance_fit(read_star(spark, data_dir))


def distance_time_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted scatter plot sample of late and on-time orders per city."""
    return distance.scatter_sample(read_star(spark, data_dir))


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's volume, lateness, order value, speed and volume rank by vehicle type."""
    return scorecard(read_star(spark, data_dir))


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minutes that each restaurant and driver adds beyond what distance explains."""
    return fit_delay_effects(read_star(spark, data_dir))


def restaurant_city_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants with orders outside their stored city, which makes reports inconsistent."""
    return restaurants.city_mismatches(read_star(spark, data_dir))


def restaurant_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into pick-up districts by single linkage with a 1.5 km radius."""
    return restaurants.assign_districts(read_star(spark, data_dir))


def kitchen_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's peak number of curated orders in preparation, and its timestamp."""
    return restaurants.peak_kitchen_concurrency(build_curated_orders(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 delivery times per city and day."""
    return sketches.delivery_percentiles(read_star(spark, data_dir))


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of daily and monthly active drivers and restaurants per city."""
    star = read_star(spark, data_dir)
    path = scratch_folder(spark, "activity")
    return sketches.activity_by_period(sketches.store_daily_activity(star, path))
