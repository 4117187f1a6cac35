"""Order counts and durations for each lifecycle status transition."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.events.stitching import when_status
from doorstep.functions.numbers import total
from doorstep.functions.structs import explode_structs
from doorstep.rules import LIFECYCLE

_STAGE_KEYS = ["city", "stage"]


def compute_stage_durations(events: DataFrame) -> DataFrame:
    """Compute entered and finished counts and mean, median and max minutes per city and stage.

    Durations are whole seconds, so the exact median is computed from a histogram. This avoids
    shuffling all of a large city's orders to a single task.
    """
    histogram = (
        _compute_stage_seconds(events)
        .groupBy(*_STAGE_KEYS, "seconds")
        .agg(F.count_if("entered").alias("count"))
    )
    seconds = F.col("seconds")
    freq = F.when(F.isnotnull("seconds"), F.col("count"))
    window = Window.partitionBy(_STAGE_KEYS)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(freq).over(window.orderBy(seconds)),
            "half": F.sum(freq).over(window) / 2,
        }
    )
    is_median_bin = F.col("half").between(F.col("up_to") - freq, F.col("up_to"))
    mean_seconds = F.try_divide(F.sum(seconds.cast("double") * freq), F.sum(freq))
    return cumulative.groupBy(_STAGE_KEYS).agg(
        total("count").alias("entered"),
        total(freq).alias("finished"),
        (mean_seconds / 60).alias("mean_min"),
        (F.avg(F.when(is_median_bin, seconds)) / 60).alias("median_min"),
        (F.max(seconds) / 60).alias("max_min"),
    )


def _compute_stage_seconds(events: DataFrame) -> DataFrame:
    """Return three stage rows per placed order, with an ``entered`` flag and elapsed seconds."""
    epoch_seconds = F.unix_seconds("event_time")
    placed_event = when_status("placed", F.struct("event_time", "msg_offset", "city"))
    orders = events.groupBy("order_id").agg(
        F.max(placed_event)["city"].alias("city"),
        *[
            F.max(when_status(status, epoch_seconds)).alias(status)
            for status in LIFECYCLE
        ],
    )
    stages = [
        F.struct(
            F.lit(f"{from_status}>{to_status}").alias("stage"),
            F.isnotnull(from_status).alias("entered"),
            (F.col(to_status) - F.col(from_status)).alias("seconds"),
        )
        for from_status, to_status in pairwise(LIFECYCLE)
    ]
    return orders.dropna(subset="placed").select("city", explode_structs(stages))
