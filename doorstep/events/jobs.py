"""Batch jobs that read the retained topic, or produce messages for it."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.events.codec import (
    decode,
    encode_lifecycles,
    extract_event_keys,
    is_well_formed,
    parse_valid_events,
)
from doorstep.events.conformance import (
    build_conformance_report,
    compute_partitioned_verdicts,
)
from doorstep.events.stitching import stitch_orders
from doorstep.functions.times import utc_date
from doorstep.sources.layers import overwrite_partitions, read_partitions, write_layer
from doorstep.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_LINES_PER_FILE = 25_000


def check_topic(messages: DataFrame, output_dir: str) -> DataFrame:
    """Return the conformance report and write malformed messages to ``output_dir/malformed``."""
    malformed_path = f"{output_dir}/malformed"
    error = F.when(~is_well_formed(), F.struct("missing_fields", "value"))
    decoded = decode(messages).select(
        "msg_offset", "order_id", "status", error.alias("fault")
    )
    materialized = materialize(decoded, "topic")
    malformed = materialized.filter("fault IS NOT NULL").select(
        "msg_offset", "status", "fault.*"
    )
    malformed_count = write_layer(malformed, malformed_path)
    log.info("listed %d malformed messages in %s", malformed_count, malformed_path)
    return build_conformance_report(
        materialized.filter("fault IS NULL"), malformed_count
    )


def check_unkeyed_topic(records: DataFrame) -> DataFrame:
    """Compute each order's verdict from ``records(partition, offset, received_at, value)``.

    Logs counts of messages, malformed messages and orders that span multiple partitions. Any such
    order indicates that the producer sends unkeyed messages, so offsets don't give arrival order.
    """
    decoded = decode(records).select(
        "partition",
        "offset",
        "received_at",
        "order_id",
        "status",
        is_well_formed().alias("sound"),
    )
    message_aggs = {"messages": F.count("*"), "malformed": F.count_if(~F.col("sound"))}
    materialized, message_metrics = materialize_with_metrics(
        decoded, "topic", message_aggs
    )
    order_aggs = {
        "orders_in_several_partitions": F.count_if(F.col("partition_count") > 1)
    }
    verdicts = compute_partitioned_verdicts(materialized.filter("sound"))
    verdicts, order_metrics = materialize_with_metrics(verdicts, "verdicts", order_aggs)
    log.info("checked the topic: %s", message_metrics | order_metrics)
    return verdicts


def backfill_orders(messages: DataFrame, path: str) -> DataFrame:
    """Assemble orders in one batch, write them to ``path`` and return the stored table.

    The output is partitioned by date and city. To repair the streaming job's own output, pass the
    result to ``StreamedOrders.add``.
    """
    orders = stitch_orders(parse_valid_events(messages))
    orders_with_date = orders.withColumn("order_date", utc_date("time_ordered"))
    row_count = overwrite_partitions(orders_with_date, path)
    log.info("backfilled %d orders into %s", row_count, path)
    return read_partitions(messages.sparkSession, schemas.STREAMED_ORDER, path)


def republish_orders(curated: DataFrame, output_dir: str) -> DataFrame:
    """Write the orders' messages to ``output_dir/messages`` as JSON lines, and read them back."""
    path = f"{output_dir}/messages"
    write_lifecycle_lines(curated, path)
    return extract_event_keys(curated.sparkSession.read.text(path))


def write_lifecycle_lines(
    curated: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Overwrite ``path`` with the orders' messages, in files small enough for micro-batches.

    An order's four lines are nearly identical, so the output is compressed by default. Set
    ``compression`` to ``none`` to disable this.
    """
    writer = encode_lifecycles(curated).select("value").write.mode("overwrite")
    writer.option("maxRecordsPerFile", _LINES_PER_FILE).text(path, compression)
