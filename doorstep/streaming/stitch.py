"""Streaming order assembly: emit each order as soon as its three milestone timestamps are known.

If a correction changes an order that was already emitted, the updated version is emitted too.
"""

import math
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from doorstep import schemas
from doorstep.events.codec import parse_valid_events
from doorstep.events.stitching import when_status
from doorstep.functions.structs import expand_struct_once
from doorstep.functions.text import concat_matching_names
from doorstep.functions.times import shifted
from doorstep.functions.trips import trip_measures
from doorstep.rules import IDLE_TIMEOUT, MILESTONES
from doorstep.session import session_settings
from doorstep.sources.files import Folder
from doorstep.streaming import order_state
from doorstep.streaming.subscription import BatchHandler, Subscription

_JOB_NAME = "stitch"

# Orders are hashed into this many blocks per shuffle partition. Each block is one state entry and
# one Python call, whose overhead far exceeds the cost of updating a single order.
BLOCKS_PER_PARTITION = 16

# A Python worker may receive all blocks of a partition at once, so partitions are kept small.
MESSAGES_PER_PARTITION = 500_000

_PARTITIONS = "spark.sql.shuffle.partitions"


def start_order_assembly(
    subscription: Subscription,
    *sinks: BatchHandler,
    idle_timeout: timedelta = IDLE_TIMEOUT,
) -> StreamingQuery:
    """Start a single query that assembles orders and passes each batch to all ``sinks``."""
    if subscription.trigger_interval is None:
        # Pending timeouts always trigger another batch, so a catch-up run would never terminate.
        subscription = replace(subscription, idle_batches=False)
    min_partitions = math.ceil(subscription.expected_messages / MESSAGES_PER_PARTITION)
    partition_count = max(int(subscription.spark.conf.get(_PARTITIONS)), min_partitions)
    block_count = subscription.settled(
        _JOB_NAME, "blocks", partition_count * BLOCKS_PER_PARTITION
    )
    orders = assemble_order_stream(subscription.messages(), block_count, idle_timeout)
    with session_settings(subscription.spark, {_PARTITIONS: str(partition_count)}):
        return subscription.for_each_batch(_JOB_NAME, orders, "update", *sinks)


def assemble_order_stream(
    messages: DataFrame, block_count: int, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Assemble messages into orders. Order state expires after ``idle_timeout`` of processing time.

    No built-in operator both emits immediately and expires idle keys, so a Python function
    manages the state. Parsing and all arithmetic stay in the JVM, and each order's messages are
    pre-aggregated before the shuffle, so a hot key doesn't overload a single task.
    """
    updates = _to_order_updates(parse_valid_events(messages))
    timeout_ms = idle_timeout // timedelta(milliseconds=1)
    order_versions = (
        updates.mapInArrow(order_state.combine_news, updates.schema.toNullable())
        .withColumn("block", F.pmod(F.xxhash64("order_id"), block_count))
        .groupBy("block")
        .applyInPandasWithState(
            lambda _block, chunks, state: order_state.update_block_state(
                timeout_ms, chunks, state
            ),
            order_state.VERSION_SCHEMA,
            order_state.STATE_SCHEMA,
            "update",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )
    timestamp_columns = dict(
        zip(
            schemas.ORDER_TIMES.names, map(F.timestamp_seconds, MILESTONES), strict=True
        )
    )
    return (
        order_versions.select(
            "*", expand_struct_once(F.from_json("details", schemas.ORDER_DETAILS))
        )
        .withColumns(timestamp_columns)
        .withColumns(trip_measures())
        .select(schemas.STITCHED_ORDER.names)
    )


def to_console(orders: DataFrame, _batch: str) -> None:
    """Print a batch to the console, for inspecting a running job."""
    orders.write.format("console").option("truncate", "false").save()


def monitoring_feed_sink(path: str) -> BatchHandler:
    """Return a sink that writes each batch as JSON Lines to its own subfolder, for monitoring."""

    def write_batch(orders: DataFrame, batch_name: str) -> None:
        orders.write.json(f"{path}/{batch_name}", "overwrite")

    return write_batch


def read_order_state(
    subscription: Subscription, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Return the checkpoint's unexpired orders, with their known statuses and expiry times."""
    spark = subscription.spark
    checkpoint = subscription.checkpoint_of(_JOB_NAME)
    if Folder(spark, checkpoint).exists("state"):
        blocks = (
            spark.read.format("statestore")
            .load(checkpoint)
            .select("value.groupState.*")
        )
    else:
        blocks = spark.createDataFrame([], order_state.STATE_SCHEMA)
    last_seen = F.timestamp_millis("seen_ms")
    has_status = {status: F.col(status) != order_state.UNKNOWN for status in MILESTONES}
    orders = blocks.mapInArrow(
        order_state.unpack_blocks, order_state.ORDER_SCHEMA
    ).select(
        "order_id",
        concat_matching_names(has_status).alias("known_statuses"),
        (F.least(*MILESTONES) != order_state.UNKNOWN).alias("is_complete"),
        last_seen.alias("last_seen_at"),
        shifted(last_seen, idle_timeout).alias("expires_at"),
    )
    return orders.where(F.col("expires_at") >= F.current_timestamp())


def _to_order_updates(events: DataFrame) -> DataFrame:
    """Convert each event to a partial order update matching the leading columns of the state."""

    def value_or_unknown(status: str, value: Column) -> Column:
        return when_status(status, value).otherwise(order_state.UNKNOWN)

    return events.select(
        "order_id",
        when_status("placed", F.to_json(F.struct(*schemas.ORDER_DETAILS.names))).alias(
            "details"
        ),
        *[
            value_or_unknown(status, F.unix_seconds("event_time")).alias(status)
            for status in MILESTONES
        ],
        value_or_unknown("placed", F.col("msg_offset")).alias("placed_offset"),
    )
