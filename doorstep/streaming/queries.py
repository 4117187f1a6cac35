"""Streaming queries over a data folder.

Each runs a streaming job over the folder's retained messages and returns the job's output once
all are processed. Where message order matters, they are replayed in offset order.
"""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.events.jobs import write_lifecycle_lines
from doorstep.lake.sandbox import (
    materialize_curated_orders,
    build_curated_orders,
    create_scratch_lake,
)
from doorstep.rules import IDLE_TIMEOUT
from doorstep.sources.datasets import read_messages, retained_topic
from doorstep.sources.scratch import scratch_folder
from doorstep.sources.topic import LinesTopic
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming import bounded_stitch, stitch
from doorstep.streaming.boards import StatusBoard, LifecycleValidationBoard
from doorstep.streaming.deadlines import LateDeliveryAlerts, OrphanOrders
from doorstep.streaming.driver_sessions import DriverSessions
from doorstep.streaming.final_orders import FinalOrders
from doorstep.streaming.heavy_hitters import BusiestRestaurants
from doorstep.streaming.hygiene import DeduplicatedEvents, ValidatedMessages
from doorstep.streaming.order_lake import StreamedOrders
from doorstep.streaming.replay import StartJob, TopicReplay, catch_up
from doorstep.streaming.subscription import BatchHandler
from doorstep.streaming.timely import UntimelyEventAudit
from doorstep.streaming.warehouse_feed import to_warehouse
from doorstep.streaming.windows import SlidingLateRate, StatusCounts
from doorstep.warehouse.facts import NATURAL_KEYS, join_facts_to_dimensions
from doorstep.warehouse.intake import without_nan
from doorstep.warehouse.jobs import load
from doorstep.warehouse.sandbox import create_sandbox_warehouse
from doorstep.warehouse.star import DATE, DRIVER, Warehouse

# Default cutoffs in broker time. Both are at lunchtime, when many orders are in flight.
_LATE_START_TIME = datetime(2025, 3, 27, 12, 30, tzinfo=UTC)
_RESTART_TIME = datetime(2025, 3, 29, 12, 30, tzinfo=UTC)


def stream_stitch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each completed order, with distance and durations."""
    orders = _order_table(spark)
    _catch_up(spark, data_dir, _make_stitch_job(orders.upsert))
    return orders.read()


def stream_stitch_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stitched orders to the lake and a monitoring feed, and return the lake table."""
    return _build_streamed_lake(spark, data_dir).read()


def stream_backfill_from_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streamed lake without a broker, from curated orders exported as JSON Lines."""
    topic = LinesTopic(_create_output_folder(spark))
    lake = StreamedOrders(spark, create_scratch_lake(spark).streamed)
    write_lifecycle_lines(build_curated_orders(spark, data_dir), topic.path)
    catch_up(spark, topic, _make_stitch_job(lake.add))
    return lake.read()


def stream_lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the streamed lake and return order metrics and before/after file counts per partition."""
    lake = _build_streamed_lake(spark, data_dir)
    report = lake.compact()
    lake.table.purge(grace_period=timedelta(0))
    return report


def stream_stitch_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = _RESTART_TIME
) -> DataFrame:
    """Return the orders stitched across a job restart, with the run that completed each."""
    messages = read_messages(spark, data_dir)
    before, after = _split_by_arrival(messages, stop_at)
    orders = _order_table(spark)
    replay = TopicReplay(spark, expected_messages=messages.count())
    job = _make_stitch_job(orders.upsert)
    replay.run(before, job, min_batches=1)
    first_run = orders.read().select("order_id", F.lit(1).alias("completed_in_run"))
    replay.run(after, job, min_batches=1)
    return (
        orders.read()
        .join(first_run, "order_id", "left")
        .fillna({"completed_in_run": 2})
    )


def stream_stitch_from_latest(
    spark: SparkSession, data_dir: str, start_at: datetime = _LATE_START_TIME
) -> DataFrame:
    """Return the orders stitched by a job that starts at the latest offset and skips the backlog."""
    backlog, new_messages = _split_by_arrival(read_messages(spark, data_dir), start_at)
    orders = _order_table(spark)
    replay = TopicReplay(spark, "latest")
    replay.publish(backlog)
    replay.run(new_messages, _make_stitch_job(orders.upsert))
    return orders.read()


def stream_wall_clock_expiry(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = _RESTART_TIME,
    idle_timeout: timedelta = IDLE_TIMEOUT,
) -> DataFrame:
    """Return the orders still in state after a restart, with the run that last reset their timer.

    Every message resets its order's idle timer, and the other timers keep running across the
    restart. An order expires after ``idle_timeout`` of processing time without a message.
    """
    messages = read_messages(spark, data_dir)
    before, after = _split_by_arrival(messages, stop_at)
    replay = TopicReplay(spark, expected_messages=messages.count())
    job = _make_stitch_job(_order_table(spark).upsert, idle_timeout=idle_timeout)
    replay.run(before, job, min_batches=1)
    run_number = F.when(F.col("last_seen_at") < datetime.now(UTC), 1).otherwise(2)
    replay.run(after, job, min_batches=1)
    return stitch.read_order_state(replay.subscription, idle_timeout).select(
        "order_id",
        "known_statuses",
        "is_complete",
        run_number.alias("clock_set_in_run"),
    )


def stream_stitch_time_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders stitched from their first timely messages, with no stage over two hours."""
    orders = FinalOrders(spark, _create_output_folder(spark))
    _replay(spark, data_dir, orders.start)
    return orders.read()


def stream_stitch_idle_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders stitched with the two-hour idle timeout measured in broker time."""
    orders = bounded_stitch.SessionizedOrders(spark, _create_output_folder(spark))
    TopicReplay(spark).run_until_closed(read_messages(spark, data_dir), orders.start)
    return orders.read()


def stream_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete orders that have been idle for over two hours."""
    orphans = OrphanOrders(spark, _create_output_folder(spark))
    _catch_up(spark, data_dir, orphans.start)
    return orphans.read()


def stream_sla_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no delivery event received within 45 minutes of pickup."""
    alerts = LateDeliveryAlerts(spark, _create_output_folder(spark))
    _replay(spark, data_dir, alerts.start)
    return alerts.read()


def stream_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's lifecycle verdict, with the first out-of-sequence message."""
    board = LifecycleValidationBoard(spark, _create_output_folder(spark))
    _replay(spark, data_dir, board.start)
    return board.read()


def stream_order_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status. Late or duplicate messages never regress it."""
    board = StatusBoard(spark, _create_output_folder(spark))
    _catch_up(spark, data_dir, board.start)
    return board.read()


def events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that fail validation, with their rejection reason and raw payload."""
    validated = ValidatedMessages(spark, _create_output_folder(spark))
    _catch_up(spark, data_dir, validated.start)
    return validated.quarantined()


def events_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed events that pass validation."""
    validated = ValidatedMessages(spark, _create_output_folder(spark))
    _catch_up(spark, data_dir, validated.start)
    return validated.read()


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifecycle events with duplicates from retries and replays removed."""
    events = DeduplicatedEvents(spark, _create_output_folder(spark))
    _replay(spark, data_dir, events.start)
    return events.read()


def stream_orders_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timely messages and distinct orders reaching each status, per city and 15-minute window."""
    counts = StatusCounts(spark, _create_output_folder(spark))
    _replay(spark, data_dir, counts.start)
    return counts.read()


def stream_untimely_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events excluded from windows because event and arrival time differ by over two hours."""
    audit = UntimelyEventAudit(spark, _create_output_folder(spark))
    _catch_up(spark, data_dir, audit.start)
    return audit.read()


def stream_sliding_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late rate and mean delivery time per city, in one-hour windows sliding by 15 minutes."""
    late_rate = SlidingLateRate(spark, _create_output_folder(spark))
    _catch_up(spark, data_dir, late_rate.start)
    return late_rate.read()


def stream_driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's working sessions, with pickup and delivery counts."""
    sessions = DriverSessions(spark, _create_output_folder(spark))
    TopicReplay(spark).run_until_closed(read_messages(spark, data_dir), sessions.start)
    return sessions.read()


def approx_busiest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants with at least 0.1% of all events, estimated in bounded memory."""
    heavy_hitters = BusiestRestaurants(spark, _create_output_folder(spark))
    _catch_up(spark, data_dir, heavy_hitters.start)
    return heavy_hitters.read()


def stream_warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed facts into the star schema and return them joined to their dimensions."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    streamed = _stream_into_warehouse(warehouse, data_dir)
    joined = join_facts_to_dimensions(
        replace(warehouse.snapshot(), fact_order=streamed)
    )
    return joined.select("order_id", *NATURAL_KEYS, *schemas.FACT_MEASURES.names)


def warehouse_settle_streamed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts written by the stream or the subsequent daily load, with reconciled drivers."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    streamed = _stream_into_warehouse(warehouse, data_dir).select(
        "order_id", "streamed"
    )
    version_before = warehouse.facts.version.number
    load(warehouse, materialize_curated_orders(spark, data_dir), single_drop=True)
    facts = warehouse.facts.read_marked("loaded", since=version_before)
    written = facts.join(streamed, "order_id", "left").filter("loaded OR streamed")
    origin = F.when(F.isnull("streamed"), "batch").when(F.col("loaded"), "settled")
    return without_nan(
        join_facts_to_dimensions(replace(warehouse.snapshot(), fact_order=written))
    ).select(
        "order_id",
        origin.otherwise("stream").alias("origin"),
        "restaurant_id",
        "driver_id",
        *DRIVER.attributes,
        "city",
        *DATE.natural_key,
        *schemas.FACT_MEASURES.names,
    )


def _stream_into_warehouse(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Stream the folder's messages into the warehouse and return the facts written."""
    version_before = warehouse.facts.version.number
    _catch_up(warehouse.spark, data_dir, _make_stitch_job(to_warehouse(warehouse)))
    return warehouse.facts.read_marked("streamed", since=version_before).filter(
        "streamed"
    )


def _catch_up(spark: SparkSession, data_dir: str, job: StartJob) -> None:
    catch_up(spark, retained_topic(spark, data_dir), job)


def _replay(spark: SparkSession, data_dir: str, job: StartJob) -> None:
    TopicReplay(spark).run(read_messages(spark, data_dir), job)


def _make_stitch_job(*sinks: BatchHandler, **options: timedelta) -> StartJob:
    return lambda subscription: stitch.start_order_assembly(
        subscription, *sinks, **options
    )


def _create_output_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "output")


def _order_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(
        spark, _create_output_folder(spark), schemas.STITCHED_ORDER, ["order_id"]
    )


def _build_streamed_lake(spark: SparkSession, data_dir: str) -> StreamedOrders:
    lake = StreamedOrders(spark, create_scratch_lake(spark).streamed)
    job = _make_stitch_job(
        lake.add, stitch.monitoring_feed_sink(_create_output_folder(spark))
    )
    TopicReplay(spark).run(read_messages(spark, data_dir), job, min_batches=3)
    return lake


def _split_by_arrival(
    messages: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("received_at") < cutoff
    return messages.filter(is_before_cutoff), messages.filter(~is_before_cutoff)
