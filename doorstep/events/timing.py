"""Broker arrival latency metrics, used to justify the streaming jobs' two-hour limits."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.events.stitching import when_status
from doorstep.functions.structs import aggregate_to_rows
from doorstep.rules import LIFECYCLE, MILESTONES

# Inclusive upper bound of each arrival lag band, in seconds; longer lags are "too_late".
_LAG_BANDS = {"within_1_min": 60, "within_15_min": 900, "within_2_h": 7200}
_TIMEOUTS_MIN = (15, 30, 60, 120, 360, 1440)


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Count events by status and lag band, where lag is arrival time minus event time.

    A negative lag indicates clock skew and is labelled ``ahead``.
    """
    lag_sec = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    band_cases = [
        F.when(lag_sec <= max_sec, name) for name, max_sec in _LAG_BANDS.items()
    ]
    lag_band = F.coalesce(F.when(lag_sec < 0, "ahead"), *band_cases, F.lit("too_late"))
    band_stats = events.groupBy("status", lag_band.alias("lag_band")).agg(
        F.count("*").alias("event_count"),
        F.min(lag_sec).alias("min_lag_sec"),
        F.max(lag_sec).alias("max_lag_sec"),
    )
    status_total = F.sum("event_count").over(Window.partitionBy("status"))
    return band_stats.withColumn("share_of_status", F.col("event_count") / status_total)


def estimate_timeout_losses(
    events: DataFrame, timeouts_min: Sequence[int] = _TIMEOUTS_MIN
) -> DataFrame:
    """Count the completed orders that each candidate idle timeout might have evicted too early.

    An order is at risk if a gap between new statuses exceeded the timeout before it completed.
    Retries during a gap can only prevent eviction, so this is an upper bound.
    """
    arrival_micros = F.unix_micros("received_at")
    first_arrivals = [
        F.min(when_status(status, arrival_micros)).alias(status) for status in LIFECYCLE
    ]
    orders = (
        events.groupBy("order_id").agg(*first_arrivals).dropna(subset=list(MILESTONES))
    )

    completed_at = F.greatest(*MILESTONES)
    arrivals = F.sort_array(
        F.array([F.least(status, completed_at) for status in LIFECYCLE])
    )
    gaps = [
        arrivals[curr] - arrivals[prev]
        for prev, curr in pairwise(range(len(LIFECYCLE)))
    ]
    max_gaps = orders.select((F.greatest(*gaps) / 60e6).alias("minutes"))

    timeout_stats = [
        F.struct(
            F.lit(timeout).alias("timeout_min"),
            F.count("*").alias("completed_orders"),
            F.count_if(F.col("minutes") > timeout).alias("orders_at_risk"),
        )
        for timeout in timeouts_min
    ]
    return aggregate_to_rows(max_gaps, timeout_stats).withColumn(
        "share_at_risk", F.try_divide("orders_at_risk", "completed_orders")
    )
