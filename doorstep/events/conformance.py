"""Validate that each order's statuses arrived in lifecycle order.

These functions expect well-formed messages. Messages are ordered by arrival, not event time, and
all messages with a null order id are grouped as one order.
"""

import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.events.stitching import when_status
from doorstep.functions.numbers import total
from doorstep.operators.joins import union_all
from doorstep.operators.ranking import top_per_group
from doorstep.rules import LIFECYCLE

VERDICT_SCHEMA = schemas.schema(
    order_id=schemas.TEXT,
    verdict=schemas.TEXT,
    message_count=schemas.LONG,
    first_wrong_offset=schemas.LONG,
    first_wrong_status=schemas.TEXT,
)

_MAX_INVALID_IDS_SHOWN = 5


def compute_order_verdicts(messages: DataFrame) -> DataFrame:
    """Compute ``verdict``, ``message_count`` and ``first_offset`` for each order.

    An order follows the lifecycle if and only if no status repeats and each status first arrives
    after its predecessor. A count and four minimum offsets suffice, so no sequence is collected.
    """
    offset = F.col("msg_offset")
    orders = messages.groupBy("order_id").agg(
        F.count("*").alias("message_count"),
        *[F.min(when_status(status, offset)).alias(status) for status in LIFECYCLE],
    )
    no_duplicates = F.col("message_count") == sum(
        F.isnotnull(name).cast("int") for name in LIFECYCLE
    )
    ordering_checks = [
        F.isnull(curr) | (F.col(prev) < F.col(curr))
        for prev, curr in pairwise(LIFECYCLE)
    ]
    return orders.select(
        "order_id",
        _verdict_column(reduce(operator.and_, ordering_checks, no_duplicates)),
        "message_count",
        F.least(*LIFECYCLE).alias("first_offset"),
    )


def build_conformance_report(messages: DataFrame, malformed_count: int) -> DataFrame:
    """Build a one-row report of topic-wide counts and the first few invalid order ids."""
    verdicts = compute_order_verdicts(messages)
    is_invalid = F.col("verdict") == "wrong"
    is_complete = F.col("verdict") == "complete"
    first_invalid = (
        verdicts.filter(is_invalid)
        .orderBy("first_offset")
        .limit(_MAX_INVALID_IDS_SHOWN)
    )
    by_arrival = F.array_sort(F.collect_list(F.struct("first_offset", "order_id")))
    counts = verdicts.agg(
        (total("message_count") + malformed_count).alias("total_messages"),
        F.lit(malformed_count).cast("bigint").alias("format_errors"),
        F.count("*").alias("orders_seen"),
        F.count_if(is_complete).alias("complete_orders"),
        F.count_if(~is_complete).alias("incomplete_orders"),
        F.count_if(is_invalid).alias("wrong_orders"),
    )
    return counts.withColumn(
        "first_wrong_ids", first_invalid.agg(by_arrival["order_id"]).scalar()
    )


def build_status_sequences(messages: DataFrame, offset_range: Column) -> DataFrame:
    """Return each order's statuses in arrival order, e.g. ``placed>cooking``, and its verdict.

    ``offset_range`` buckets offsets into consecutive ranges. An order's messages are sorted per
    range in separate tasks, which emit one digit per message. For a skewed order id, the final
    aggregation therefore only concatenates strings instead of collecting individual messages.
    """

    def concat_by_offset(offset_col: str, digits: Column) -> Column:
        segments = F.sort_array(
            F.collect_list(F.struct(offset_col, digits.alias("digits")))
        )
        return F.array_join(segments["digits"], ">").alias("digits")

    status_code = F.array_position(F.lit(list(LIFECYCLE)), F.col("status")).cast(
        "string"
    )
    partial_sequences = messages.groupBy("order_id", offset_range).agg(
        concat_by_offset("msg_offset", status_code),
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("range_start"),
    )
    orders = partial_sequences.groupBy("order_id").agg(
        concat_by_offset("range_start", F.col("digits")),
        F.sum("messages").alias("message_count"),
        F.min("range_start").alias("first_offset"),
    )
    statuses = F.col("digits")
    for code, status in enumerate(LIFECYCLE, start=1):
        statuses = F.replace(statuses, F.lit(str(code)), F.lit(status))
    verdict = _verdict_column(F.lit(">".join(LIFECYCLE)).startswith(statuses))
    return orders.select(
        "order_id", statuses.alias("statuses"), "message_count", "first_offset", verdict
    )


def update_verdicts(verdicts: DataFrame, messages: DataFrame) -> DataFrame:
    """Update ``verdicts`` with new ``messages``, recording each order's first violation."""
    # Any five messages must include a violation, so an order's later messages only need counting.
    earliest = top_per_group(
        messages, ["order_id"], ["msg_offset"], len(LIFECYCLE) + 1, "place"
    )
    arrivals = earliest.select(
        "order_id", F.struct("msg_offset", "status").alias("message")
    )
    combined = union_all([verdicts, arrivals, messages.groupBy("order_id").count()])
    orders = combined.groupBy("order_id").agg(
        total("message_count").alias("seen"),
        (total("message_count") + total("count")).alias("message_count"),
        F.max("first_wrong_offset").alias("first_wrong_offset"),
        F.any_value("first_wrong_status", True).alias("first_wrong_status"),
        F.sort_array(F.collect_list("message")).alias("arrivals"),
    )

    def is_out_of_sequence(message: Column, index: Column) -> Column:
        position = F.least(F.col("seen") + index, F.lit(len(LIFECYCLE))).cast("int")
        return ~message["status"].eqNullSafe(F.get(F.lit(list(LIFECYCLE)), position))

    first_violation = F.get(F.filter("arrivals", is_out_of_sequence), 0)
    updated = orders.withColumns(
        {
            "first_wrong_offset": F.coalesce(
                "first_wrong_offset", first_violation["msg_offset"]
            ),
            "first_wrong_status": F.coalesce(
                "first_wrong_status", first_violation["status"]
            ),
        }
    )
    return updated.select("*", _verdict_column(F.isnull("first_wrong_offset"))).select(
        VERDICT_SCHEMA.names
    )


def compute_partitioned_verdicts(messages: DataFrame) -> DataFrame:
    """Compute each order's verdict, counts and first violation for a partitioned topic.

    Messages are ordered by ``received_at``, then ``partition``, then ``offset``. Only the first five
    messages of each order are collected.
    """
    sort_cols = ["received_at", "partition", "offset"]
    earliest = top_per_group(
        messages, ["order_id"], sort_cols, len(LIFECYCLE) + 1, "place"
    )
    expected_status = F.get(F.lit(list(LIFECYCLE)), F.col("place") - 1)
    violations = earliest.filter(~F.col("status").eqNullSafe(expected_status))
    partial_results = [
        messages.groupBy("order_id", "partition").count(),
        violations.select("order_id", F.struct(sort_cols).alias("departure")),
    ]
    orders = (
        union_all(partial_results)
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("message_count"),
            F.count("count").cast("int").alias("partition_count"),
            F.min("departure").alias("departure"),
        )
    )
    return orders.select(
        "order_id",
        _verdict_column(F.isnull("departure")),
        "message_count",
        "partition_count",
        F.col("departure.partition").alias("first_wrong_partition"),
        F.col("departure.offset").alias("first_wrong_offset"),
    )


def _verdict_column(follows_lifecycle: Column) -> Column:
    progress = F.when(F.col("message_count") == len(LIFECYCLE), "complete").otherwise(
        "in_progress"
    )
    return F.when(follows_lifecycle, progress).otherwise("wrong").alias("verdict")
