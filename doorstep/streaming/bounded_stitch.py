"""Order stitching on broker time instead of processing time, so that replays are deterministic.

The job groups an order's messages into session windows over ``received_at``. It runs entirely in
the JVM, is append-only, and evicts an order's state when its session closes. Late-arriving
messages are written to the job's ``lagging`` table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep import schemas
from doorstep.events.codec import parse_valid_events
from doorstep.events.stitching import build_completed_orders, latest_milestones
from doorstep.functions.times import interval_text
from doorstep.rules import IDLE_TIMEOUT
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.lagging import LateArrivingMessages
from doorstep.streaming.subscription import Subscription

_SESSIONIZED_ORDER_SCHEMA = schemas.schema(
    schemas.schema(order_id=schemas.TEXT, stretch_start=schemas.TIMESTAMP),
    schemas.ORDER_PARTIES,
    schemas.ORDER_TIMES,
    schemas.TRIP_MEASURES,
)


class SessionizedOrders:
    """Builds one order per session window. A gap longer than ``idle_timeout`` ends the session."""

    def __init__(
        self, spark: SparkSession, path: str, idle_timeout: timedelta = IDLE_TIMEOUT
    ):
        self._orders = VersionedTable(
            spark, f"{path}/orders", _SESSIONIZED_ORDER_SCHEMA
        )
        self.lagging = LateArrivingMessages(spark, f"{path}/lagging")
        self._idle_timeout = idle_timeout

    def read(self) -> DataFrame:
        return self._orders.read()

    def start(self, subscription: Subscription) -> StreamingQuery:
        messages = subscription.messages()
        # Every message advances the watermark, including invalid ones.
        watermarked = messages.withWatermark(
            "received_at", interval_text(subscription.clock_skew)
        )
        session_window = F.session_window(
            "received_at", interval_text(self._idle_timeout)
        )
        milestones = (
            parse_valid_events(watermarked)
            .groupBy("order_id", session_window)
            .agg(*latest_milestones())
        )
        sessions = milestones.withColumn("stretch_start", F.col("session_window.start"))
        orders = build_completed_orders(sessions, "stretch_start").select(
            _SESSIONIZED_ORDER_SCHEMA.names
        )
        return self.lagging.start_beside(
            subscription, "idle_timeout_stitch", messages, orders, self._orders.append
        )
