"""Sessionization of drivers' pickup and delivery events into working sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep import schemas
from doorstep.functions.times import interval_text, time_slot
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.lagging import LateArrivingMessages
from doorstep.streaming.subscription import Subscription
from doorstep.streaming.timely import filter_timely_events

# An inactivity gap of at least this length ends a session.
SESSION_GAP = timedelta(minutes=90)

_SESSION_KEY_SCHEMA = schemas.schema(
    driver_id=schemas.TEXT,
    session_start=schemas.TIMESTAMP,
    session_end=schemas.TIMESTAMP,
)
_SESSION_SCHEMA = schemas.schema(
    _SESSION_KEY_SCHEMA, pickups=schemas.LONG, deliveries=schemas.LONG
)
_STOP_SCHEMA = schemas.schema(
    driver_id=schemas.TEXT,
    slot=schemas.LONG,
    order_id=schemas.TEXT,
    status=schemas.TEXT,
)


class DriverSessions:
    """Stores closed sessions with exact counts of distinct orders picked up and delivered.

    Order ids are not kept in session state, because the session of a shared or placeholder
    driver id may never close. Instead, each stop (an order's pickup or delivery) is stored
    as a row, and the rows are counted when their session closes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._sessions = VersionedTable(spark, f"{path}/sessions", _SESSION_SCHEMA)
        self._stops = VersionedTable(spark, f"{path}/stops", _STOP_SCHEMA)
        self.lagging = LateArrivingMessages(spark, f"{path}/lagging")

    def read(self) -> DataFrame:
        return self._sessions.read()

    def start(self, subscription: Subscription) -> StreamingQuery:
        """Start windowing events per driver and per stop. A stop's window never outlasts its driver's."""
        is_driver_stop = F.col("status").isin("picked", "delivered") & F.isnotnull(
            "driver_id"
        )
        stop_or_driver = F.explode(F.array(F.struct("order_id", "status"), F.lit(None)))
        # Subtract a microsecond, as Spark merges events exactly one gap apart into one session.
        gap = interval_text(SESSION_GAP - timedelta(microseconds=1))
        messages = subscription.messages()
        windows = (
            filter_timely_events(messages, subscription.clock_skew, is_driver_stop)
            .withColumn("stop", stop_or_driver)
            .groupBy("driver_id", "stop", F.session_window("event_time", gap))
            .agg(F.max("event_time").alias("session_end"))
            .withColumn("session_start", F.col("session_window.start"))
            .drop("session_window")
        )
        return self.lagging.start_beside(
            subscription, "driver_sessions", messages, windows, self._close
        )

    def _close(self, windows: DataFrame, batch_id: str) -> None:
        # A slot is too short to contain a session gap, so (driver_id, slot) identifies one session.
        first_slot = time_slot("session_start", SESSION_GAP)
        last_slot = time_slot("session_end", SESSION_GAP)
        stops = windows.filter("stop IS NOT NULL").select(
            "*", "stop.*", first_slot.alias("slot")
        )
        self._stops.append(stops, batch_id)

        sessions = windows.filter("stop IS NULL")
        min_slot = sessions.agg(F.min(first_slot)).first()[0]
        if min_slot is None:
            return
        session_counts = (
            sessions.withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
            .join(
                self._stops.read().filter(F.col("slot") >= min_slot),
                ["driver_id", "slot"],
            )
            .select(*_SESSION_KEY_SCHEMA.names, "order_id", "status")
            .distinct()
            .groupBy(_SESSION_KEY_SCHEMA.names)
            .agg(
                F.count_if(F.col("status") == "picked").alias("pickups"),
                F.count_if(F.col("status") == "delivered").alias("deliveries"),
            )
        )
        self._sessions.append(session_counts, batch_id)
