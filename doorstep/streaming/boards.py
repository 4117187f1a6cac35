"""Per-order tables updated from the stream: current status and lifecycle validation verdict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep import schemas
from doorstep.events.codec import decode, is_well_formed, parse_valid_events
from doorstep.events.conformance import VERDICT_SCHEMA, update_verdicts
from doorstep.rules import LIFECYCLE
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.subscription import Subscription
from doorstep.streaming.totals import upsert_aggregates

_PROGRESS_SCHEMA = schemas.schema(
    schemas.schema(
        step=schemas.LONG, status_time=schemas.TIMESTAMP, msg_offset=schemas.LONG
    ),
    schemas.ORDER_PARTIES,
    status=schemas.TEXT,
)
_ORDER_STATUS_SCHEMA = schemas.schema(
    order_id=schemas.TEXT,
    furthest=_PROGRESS_SCHEMA,
    first_event_time=schemas.TIMESTAMP,
    event_count=schemas.LONG,
)


class StatusBoard:
    """Tracks each order's most advanced status. Late or duplicate messages never regress it."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _ORDER_STATUS_SCHEMA, ["order_id"])

    def read(self) -> DataFrame:
        status_fields = ("status", "status_time", *schemas.ORDER_PARTIES.names)
        status_cols = [f"furthest.{name}" for name in status_fields]
        return self._table.read().select(
            "order_id", *status_cols, "first_event_time", "event_count"
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        step = F.array_position(F.lit(list(LIFECYCLE)), F.col("status"))
        events = parse_valid_events(subscription.messages())
        updates = events.withColumns(
            {"step": step, "status_time": F.col("event_time")}
        ).select(
            "order_id",
            F.struct(_PROGRESS_SCHEMA.names).alias("furthest"),
            F.col("event_time").alias("first_event_time"),
            F.lit(1).alias("event_count"),
        )
        return subscription.for_each_batch(
            "status_board", updates, "append", self._apply
        )

    def _apply(self, updates: DataFrame, batch_id: str) -> None:
        agg_funcs = {"furthest": F.max, "first_event_time": F.min, "event_count": F.sum}
        upsert_aggregates(
            self._table,
            updates,
            batch_id,
            {name: agg(name) for name, agg in agg_funcs.items()},
        )


class LifecycleValidationBoard:
    """Validates each order's messages against the lifecycle and records the first violation."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, VERDICT_SCHEMA, ["order_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def malformed_messages(self) -> int:
        """Return the running count of malformed messages, which is committed with the verdicts."""
        return self._table.version.notes.get("malformed_messages", 0)

    def start(self, subscription: Subscription) -> StreamingQuery:
        decoded = decode(subscription.messages()).select(
            "msg_offset", "order_id", "status", is_well_formed().alias("well_formed")
        )
        return subscription.for_each_batch(
            "conformance", decoded, "append", self._apply
        )

    def _apply(self, decoded: DataFrame, batch_id: str) -> None:
        well_formed = decoded.filter("well_formed")
        malformed_count = (
            self.malformed_messages() + decoded.filter("NOT well_formed").count()
        )
        verdicts = update_verdicts(self._table.read(keys=well_formed), well_formed)
        self._table.upsert(verdicts, batch_id, malformed_messages=malformed_count)
