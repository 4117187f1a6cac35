"""Streaming jobs that report orders with overdue events: orphan orders and late deliveries.

The stream clock is the maximum ``received_at`` seen so far. It is committed with the table, and
deadlines are compared with it at read time. A deadline therefore expires without another message
for that order and without a table scan, and a replay reports the same orders as the live run.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from doorstep import schemas
from doorstep.events.codec import decode
from doorstep.events.stitching import when_status
from doorstep.functions.text import concat_matching_names
from doorstep.functions.times import shifted
from doorstep.rules import IDLE_TIMEOUT, LATE_THRESHOLD_MINUTES, MILESTONES
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.subscription import Subscription
from doorstep.streaming.totals import upsert_aggregates


class _OrderStateTable:
    """Stores running aggregates per order in ``state_fields``, along with the stream clock."""

    def __init__(self, spark: SparkSession, path: str, **state_fields: DataType):
        schema = schemas.schema(order_id=schemas.TEXT, **state_fields)
        self._table = VersionedTable(spark, path, schema, ["order_id"])

    def _orders_past(self, deadline: Column) -> DataFrame:
        version = self._table.version
        clock = F.timestamp_micros(F.lit(version.notes.get("clock")).cast("long"))
        return self._table.scan(version.files).filter(deadline < clock)

    def _start(
        self,
        subscription: Subscription,
        job_name: str,
        input_cols: dict[str, Column],
        agg_exprs: dict[str, Column],
    ) -> StreamingQuery:
        """Start a query that derives ``input_cols`` per valid event and merges them with ``agg_exprs``."""

        def process_batch(updates: DataFrame, batch_id: str) -> None:
            max_received_at = updates.agg(F.max(F.unix_micros("received_at"))).first()[
                0
            ]
            clock = max(
                max_received_at, self._table.version.notes.get("clock", max_received_at)
            )
            valid_updates = updates.filter("usable").select(self._table.schema.names)
            upsert_aggregates(
                self._table, valid_updates, batch_id, agg_exprs, clock=clock
            )

        events = decode(subscription.messages()).withColumns(input_cols)
        updates = events.select("order_id", "usable", "received_at", *input_cols)
        return subscription.for_each_batch(job_name, updates, "append", process_batch)


class OrphanOrders(_OrderStateTable):
    """Reports incomplete orders past the idle timeout. A late message clears the orphan status."""

    def __init__(self, spark: SparkSession, path: str):
        milestone_flags = dict.fromkeys(MILESTONES, schemas.BOOLEAN)
        super().__init__(
            spark,
            path,
            **milestone_flags,
            event_count=schemas.LONG,
            last_received_at=schemas.TIMESTAMP,
        )

    def read(self) -> DataFrame:
        missing = concat_matching_names({name: ~F.col(name) for name in MILESTONES})
        idle_orders = self._orders_past(shifted("last_received_at", IDLE_TIMEOUT))
        return idle_orders.filter(missing != "").select(
            "order_id",
            missing.alias("missing_statuses"),
            "event_count",
            "last_received_at",
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        input_cols = {name: F.col("status") == name for name in MILESTONES}
        input_cols |= {
            "last_received_at": F.col("received_at"),
            "event_count": F.lit(1),
        }
        agg_exprs = {name: F.max(name) for name in input_cols} | {
            "event_count": F.sum("event_count")
        }
        return self._start(subscription, "orphans", input_cols, agg_exprs)


class LateDeliveryAlerts(_OrderStateTable):
    """Reports orders whose delivery event missed the deadline after pickup, and when it arrived."""

    def __init__(self, spark: SparkSession, path: str):
        pickup_schema = schemas.schema(
            msg_offset=schemas.LONG,
            time_picked=schemas.TIMESTAMP,
            driver_id=schemas.TEXT,
            city=schemas.TEXT,
        )
        super().__init__(
            spark, path, pick_up=pickup_schema, resolved_at=schemas.TIMESTAMP
        )

    def read(self) -> DataFrame:
        deadline = shifted(
            "pick_up.time_picked", timedelta(minutes=LATE_THRESHOLD_MINUTES)
        )
        is_overdue = F.isnull("resolved_at") | (F.col("resolved_at") > deadline)
        pickup_cols = [
            f"pick_up.{name}" for name in ("driver_id", "city", "time_picked")
        ]
        alerts = self._orders_past(deadline).filter(is_overdue)
        return alerts.select(
            "order_id", *pickup_cols, deadline.alias("deadline"), "resolved_at"
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        time_picked = F.col("event_time").alias("time_picked")
        pickup = F.struct("msg_offset", time_picked, "driver_id", "city")
        input_cols = {
            "pick_up": when_status("picked", pickup),
            "resolved_at": when_status("delivered", F.col("received_at")),
        }
        return self._start(
            subscription,
            "late_alerts",
            input_cols,
            {name: F.min(name) for name in input_cols},
        )
