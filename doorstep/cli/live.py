"""Commands for the order lifecycle topic."""

from argparse import Namespace

from pyspark.sql import SparkSession

from doorstep.cli.options import (
    LAKE_OPTION,
    OUTPUT_OPTION,
    SAVE_TO_OPTION,
    SUBSCRIPTION_OPTIONS,
    TOPIC_OPTION,
    CommandGroup,
    option,
    save_or_show,
    subscription_from_args,
)
from doorstep.events import jobs
from doorstep.events.codec import encode_lifecycles
from doorstep.lake.jobs import read_curated
from doorstep.sources.layers import LakePaths
from doorstep.sources.topic import KafkaTopic, topic_at
from doorstep.streaming.boards import StatusBoard, LifecycleValidationBoard
from doorstep.streaming.bounded_stitch import SessionizedOrders
from doorstep.streaming.deadlines import LateDeliveryAlerts, OrphanOrders
from doorstep.streaming.driver_sessions import DriverSessions
from doorstep.streaming.final_orders import FinalOrders
from doorstep.streaming.heavy_hitters import BusiestRestaurants
from doorstep.streaming.hygiene import DeduplicatedEvents, ValidatedMessages
from doorstep.streaming.order_lake import StreamedOrders
from doorstep.streaming.stitch import start_order_assembly, to_console
from doorstep.streaming.subscription import await_all
from doorstep.streaming.warehouse_feed import to_warehouse
from doorstep.streaming.windows import SlidingLateRate, StatusCounts
from doorstep.warehouse.star import Warehouse

commands = CommandGroup()

_LIVE_TABLES = {
    "valid-events": ValidatedMessages,
    "distinct-events": DeduplicatedEvents,
    "status-board": StatusBoard,
    "conformance": LifecycleValidationBoard,
    "orphans": OrphanOrders,
    "late-alerts": LateDeliveryAlerts,
    "status-counts": StatusCounts,
    "late-rate": SlidingLateRate,
    "driver-sessions": DriverSessions,
    "busiest-restaurants": BusiestRestaurants,
    "final-orders": FinalOrders,
    "stretch-orders": SessionizedOrders,
}
_LIVE_TABLE_OPTIONS = (
    option(
        "table", ", ".join(_LIVE_TABLES), choices=list(_LIVE_TABLES), metavar="TABLE"
    ),
    option("--path", "the table's folder", required=True),
)
_TO_LAKE_OPTION = option(
    "--to-lake", "also add the orders to this lake's streamed folder", metavar="LAKE"
)


@commands.taking(
    *SUBSCRIPTION_OPTIONS,
    _TO_LAKE_OPTION,
    option(
        "--to-warehouse",
        "also upsert the orders into this warehouse",
        metavar="WAREHOUSE",
    ),
)
def stitch(spark: SparkSession, args: Namespace) -> None:
    """Assemble completed orders from lifecycle messages and stream them to the console."""
    sinks = [to_console]
    if args.to_lake:
        sinks.append(_open_streamed_orders(spark, args.to_lake).add)
    if args.to_warehouse:
        sinks.append(to_warehouse(Warehouse(spark, args.to_warehouse)))
    await_all(start_order_assembly(subscription_from_args(spark, args), *sinks))


@commands.taking(*_LIVE_TABLE_OPTIONS, *SUBSCRIPTION_OPTIONS)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the live tables up to date from the topic."""
    await_all(
        _LIVE_TABLES[args.table](spark, args.path).start(
            subscription_from_args(spark, args)
        )
    )


@commands.taking(*_LIVE_TABLE_OPTIONS, SAVE_TO_OPTION)
def show(spark: SparkSession, args: Namespace) -> None:
    """Read the current snapshot of a live table."""
    save_or_show(_LIVE_TABLES[args.table](spark, args.path).read(), args.save_to)


@commands.taking(LAKE_OPTION)
def compact_stream(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake's streamed orders, and print the files that are no longer needed."""
    orders = _open_streamed_orders(spark, args.lake)
    save_or_show(orders.compact())
    for path in orders.table.unused_files():
        print(path)


@commands.taking(TOPIC_OPTION, OUTPUT_OPTION)
def check_topic(spark: SparkSession, args: Namespace) -> None:
    """Report on all retained messages, and write the malformed ones to a directory."""
    save_or_show(jobs.check_topic(args.topic.read(spark), args.output))


@commands.taking(TOPIC_OPTION, SAVE_TO_OPTION)
def check_unkeyed_topic(spark: SparkSession, args: Namespace) -> None:
    """Validate each order's status sequence by arrival time across a Kafka topic's partitions."""
    if not isinstance(args.topic, KafkaTopic):
        raise SystemExit(
            "only a Kafka topic has partitions; use check-topic for a folder"
        )
    records = args.topic.records(spark).selectExpr(
        "partition",
        "offset",
        "timestamp AS received_at",
        "CAST(value AS STRING) AS value",
    )
    save_or_show(jobs.check_unkeyed_topic(records), args.save_to)


@commands.taking(TOPIC_OPTION, OUTPUT_OPTION, _TO_LAKE_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Assemble orders from all retained messages in one batch."""
    orders = jobs.backfill_orders(args.topic.read(spark), args.output)
    if args.to_lake:
        _open_streamed_orders(spark, args.to_lake).add(orders)


@commands.taking(
    LAKE_OPTION,
    option("--to", "kafka://HOST:PORT/NAME, or a folder to write to", required=True),
)
def republish(spark: SparkSession, args: Namespace) -> None:
    """Send the curated orders to Kafka as lifecycle messages, or write them as JSON lines."""
    curated = read_curated(spark, LakePaths(args.lake))
    target = topic_at(args.to)
    if isinstance(target, KafkaTopic):
        target.send(encode_lifecycles(curated))
    else:
        jobs.republish_orders(curated, args.to)


def _open_streamed_orders(spark: SparkSession, lake_root: str) -> StreamedOrders:
    return StreamedOrders(spark, LakePaths(lake_root).streamed)
