"""Filter streams to events within the time tolerance, and audit the events outside it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep import schemas
from doorstep.events.codec import decode, is_within_time_tolerance, parse_valid_events
from doorstep.functions.times import interval_text, shifted
from doorstep.rules import MAX_EVENT_TIME_SKEW
from doorstep.sources.parquet import read_parquet
from doorstep.streaming.subscription import Subscription


def filter_timely_events(
    messages: DataFrame, clock_skew: timedelta, condition: Column
) -> DataFrame:
    """Return the valid, timely events that match ``condition``, watermarked on ``event_time``.

    A timely event can lead the broker's clock by ``MAX_EVENT_TIME_SKEW`` and the next can lag it
    by as much, so with twice that watermark delay only a message beyond ``clock_skew`` can be late.
    Excluded messages get a placeholder event time just outside the tolerance, so they advance the
    watermark during low-traffic periods before being filtered out.
    """
    is_included = F.col("usable") & is_within_time_tolerance() & condition
    placeholder_time = shifted(
        "received_at", -MAX_EVENT_TIME_SKEW - timedelta(seconds=1)
    )
    return (
        decode(messages)
        .withColumn(
            "event_time",
            F.when(is_included, F.col("event_time")).otherwise(placeholder_time),
        )
        .withWatermark(
            "event_time", interval_text(2 * MAX_EVENT_TIME_SKEW + clock_skew)
        )
        .filter(is_within_time_tolerance())
    )


class UntimelyEventAudit:
    """Audit table of the valid events that :func:`filter_timely_events` drops as untimely."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        return read_parquet(self._spark, schemas.EVENT, self._path)

    def start(self, subscription: Subscription) -> StreamingQuery:
        untimely_events = parse_valid_events(subscription.messages()).filter(
            ~is_within_time_tolerance()
        )
        return subscription.append_to_folder(
            "untimely_events", untimely_events, self._path
        )
