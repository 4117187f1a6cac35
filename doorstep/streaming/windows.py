"""Streaming metrics per city and time window, stored in tables that are updated every batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep import schemas
from doorstep.events.codec import is_within_time_tolerance, parse_valid_events
from doorstep.functions.numbers import total
from doorstep.operators.joins import join_null_safe, union_all
from doorstep.sources.scratch import materialize
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.stitch import start_order_assembly
from doorstep.streaming.subscription import Subscription
from doorstep.streaming.timely import UntimelyEventAudit
from doorstep.streaming.totals import upsert_aggregates

QUARTER_HOUR = "15 minutes"

_CITY_WINDOW_SCHEMA = schemas.schema(window_start=schemas.TIMESTAMP, city=schemas.TEXT)
_COUNTED_ORDER_SCHEMA = schemas.schema(
    order_id=schemas.TEXT,
    city=schemas.TEXT,
    time_picked=schemas.TIMESTAMP,
    time_delivered=schemas.TIMESTAMP,
    is_late=schemas.BOOLEAN,
)


class StatusCounts:
    """Message and distinct order counts per status, city and 15-minute tumbling window."""

    def __init__(self, spark: SparkSession, path: str):
        key_schema = schemas.schema(_CITY_WINDOW_SCHEMA, status=schemas.TEXT)
        schema = schemas.schema(
            key_schema, message_count=schemas.LONG, order_count=schemas.LONG
        )
        self._table = VersionedTable(spark, f"{path}/counts", schema, key_schema.names)
        counted_schema = schemas.schema(key_schema, order_id=schemas.TEXT)
        self._counted = VersionedTable(
            spark, f"{path}/counted", counted_schema, counted_schema.names
        )
        self.untimely = UntimelyEventAudit(spark, f"{path}/untimely")

    def read(self) -> DataFrame:
        return self._table.read()

    def start(self, subscription: Subscription) -> list[StreamingQuery]:
        """Start counting timely events and writing the rest to the ``untimely`` audit table.

        Streams have no exact distinct count, and a set of IDs per window would hold all of a city's
        orders for 15 minutes. Orders are instead deduplicated against a table of those already
        counted in each window. This needs no watermark, so it drops no late data.
        """
        window_start = F.window("event_time", QUARTER_HOUR)["start"].alias(
            "window_start"
        )
        timely_events = parse_valid_events(subscription.messages()).filter(
            is_within_time_tolerance()
        )
        events = timely_events.select(window_start, "city", "status", "order_id")
        return [
            subscription.for_each_batch("status_counts", events, "append", self._apply),
            self.untimely.start(subscription),
        ]

    def _apply(self, events: DataFrame, batch_name: str) -> None:
        counted_orders = self._counted.read(keys=events)
        new_orders = join_null_safe(
            events.distinct(), counted_orders, self._counted.key, "left_anti"
        )
        new_orders = materialize(new_orders, "new-orders")
        rows_by_metric = {"message_count": events, "order_count": new_orders}
        increments = union_all(
            df.withColumn(name, F.lit(1)) for name, df in rows_by_metric.items()
        )
        upsert_aggregates(
            self._table,
            increments.drop("order_id"),
            batch_name,
            {name: total(name) for name in rows_by_metric},
        )
        self._counted.append(new_orders, batch_name)


class SlidingLateRate:
    """Late rate and mean delivery time per city, over a 1-hour window sliding every 15 minutes."""

    _TOTALS = ("delivered_orders", "late_orders", "delivery_seconds")

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.schema(
            _CITY_WINDOW_SCHEMA, **dict.fromkeys(self._TOTALS, schemas.LONG)
        )
        self._table = VersionedTable(
            spark, f"{path}/totals", schema, _CITY_WINDOW_SCHEMA.names
        )
        self._counted = VersionedTable(
            spark, f"{path}/counted", _COUNTED_ORDER_SCHEMA, ["order_id"]
        )

    def read(self) -> DataFrame:
        order_count = F.col("delivered_orders")
        windows = self._table.read().filter(order_count > 0)
        return windows.select(
            *_CITY_WINDOW_SCHEMA.names,
            order_count,
            "late_orders",
            F.try_divide("late_orders", order_count).alias("late_rate"),
            (F.try_divide("delivery_seconds", order_count) / 60).alias(
                "avg_delivery_time_min"
            ),
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        return start_order_assembly(subscription, self.add)

    def add(self, orders: DataFrame, batch_name: str) -> None:
        """Add a batch to the totals. Can be one of several sinks of an order assembly stream.

        An order's previously counted version is first retracted from its windows, even if its
        streaming state has expired. The totals are integers, so this leaves no rounding error.
        """
        retractions = self._counted.read(keys=orders).withColumn("weight", F.lit(-1))
        weight = F.coalesce("weight", F.lit(1)).cast("bigint")
        delivery_seconds = F.unix_seconds("time_delivered") - F.unix_seconds(
            "time_picked"
        )
        deltas = union_all([orders, retractions]).select(
            F.window("time_delivered", "1 hour", QUARTER_HOUR)["start"].alias(
                "window_start"
            ),
            "city",
            weight.alias("delivered_orders"),
            (weight * F.col("is_late").cast("int")).alias("late_orders"),
            (weight * delivery_seconds).alias("delivery_seconds"),
        )
        upsert_aggregates(
            self._table,
            deltas,
            batch_name,
            {name: F.sum(name) for name in self._TOTALS},
        )
        # Written last, so a retry after a failure between the writes still reads the old versions.
        self._counted.upsert(orders, batch_name)
