"""Orders for consumers that cannot handle updates: each is appended once, when it completes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep import schemas
from doorstep.events.codec import is_within_time_tolerance, parse_valid_events
from doorstep.events.stitching import build_completed_orders, first_milestones
from doorstep.operators.joins import union_all
from doorstep.rules import MILESTONES
from doorstep.sources.scratch import materialize
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.subscription import Subscription

# Maximum preparation time, and maximum delivery time, for events to count as one order.
MAX_STAGE_DURATION = timedelta(hours=2)

_MILESTONE_SCHEMA = schemas.schema(
    msg_offset=schemas.LONG, event_time=schemas.TIMESTAMP
)
_PROGRESS_SCHEMA = schemas.schema(
    order_id=schemas.TEXT,
    placed=schemas.schema(_MILESTONE_SCHEMA, schemas.ORDER_DETAILS),
    picked=_MILESTONE_SCHEMA,
    delivered=_MILESTONE_SCHEMA,
    closed=schemas.BOOLEAN,
)


class FinalOrders:
    """Stitches orders from the first timely message of each status and never updates them.

    A later offset cannot replace a first message, so an order is finalized in the batch containing
    its last milestone. This needs neither a watermark nor Spark's state store, and the result is
    independent of broker clock skew. ``progress`` stores the milestones of open orders. For closed
    orders it keeps only the id, so that an id that reappears days later is not emitted again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._orders = VersionedTable(spark, f"{path}/orders", schemas.STITCHED_ORDER)
        self.progress = VersionedTable(
            spark, f"{path}/progress", _PROGRESS_SCHEMA, ["order_id"]
        )

    def read(self) -> DataFrame:
        return self._orders.read()

    def start(self, subscription: Subscription) -> StreamingQuery:
        is_timely_milestone = is_within_time_tolerance() & F.col("status").isin(
            *MILESTONES
        )
        events = parse_valid_events(subscription.messages()).filter(is_timely_milestone)
        return subscription.for_each_batch(
            "final_orders", events, "append", self._apply
        )

    def _apply(self, events: DataFrame, batch_id: str) -> None:
        updates = events.groupBy("order_id").agg(*first_milestones())
        pending_orders = materialize(
            union_all(
                [
                    self.progress.read(keys=events),
                    updates.withColumn("closed", F.lit(False)),
                ]
            )
            .groupBy("order_id")
            .agg(
                *[F.min(name).alias(name) for name in MILESTONES],
                F.max("closed").alias("closed"),
            )
            .filter(~F.col("closed")),
            "undecided",
        )
        prep_minutes = F.col("prep_time_min")
        delivery_minutes = F.col("delivery_time_min")
        max_minutes = MAX_STAGE_DURATION / timedelta(minutes=1)
        has_valid_durations = prep_minutes.between(
            0, max_minutes
        ) & delivery_minutes.between(0, max_minutes)
        self._orders.append(
            build_completed_orders(pending_orders).filter(has_valid_durations), batch_id
        )

        # Write progress last, so that orders are still open on retry if the batch fails between writes.
        is_open = F.greatest(*map(F.isnull, MILESTONES))
        open_milestones = {name: F.when(is_open, F.col(name)) for name in MILESTONES}
        self.progress.upsert(
            pending_orders.withColumns(open_milestones | {"closed": ~is_open}), batch_id
        )
