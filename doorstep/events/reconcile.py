"""Reconcile the streaming and batch outputs by order id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.events.codec import parse_valid_events
from doorstep.events.stitching import stitch_orders
from doorstep.functions.text import empty_to_null, concat_matching_names

_COMPARED_COLUMNS = [*schemas.ORDER_PARTIES.names, *schemas.ORDER_TIMES.names]


def reconcile(messages: DataFrame, curated: DataFrame) -> DataFrame:
    """Report whether each order is missing from either path and which columns differ.

    A curated order counts as missing from the stream only if it was placed between the first
    and last message arrivals. Timestamps are compared at second precision, as in the messages.
    """
    stream_orders = _prepare_join_side(
        stitch_orders(parse_valid_events(messages)), "stream"
    )
    joined = stream_orders.join(
        _prepare_join_side(curated, "batch"), "order_id", "full"
    )

    first_arrival = messages.agg(F.min("received_at")).scalar()
    last_arrival = messages.agg(F.max("received_at")).scalar()
    is_in_arrival_range = F.col("batch.time_ordered").between(
        first_arrival, last_arrival
    )

    differing_columns = concat_matching_names(
        {name: _differs(name) for name in _COMPARED_COLUMNS}
    )
    outcome = (
        F.when(F.isnull("batch"), "stream_only")
        .when(F.isnull("stream"), "batch_only")
        .when(differing_columns == "", "equal")
        .otherwise("different")
    )
    return joined.filter(F.isnotnull("stream") | is_in_arrival_range).select(
        "order_id",
        outcome.alias("outcome"),
        F.when(outcome == "different", differing_columns).alias("differing_columns"),
        F.col("stream.delivery_time_min").alias("stream_delivery_min"),
        F.col("batch.delivery_time_min").alias("batch_delivery_min"),
    )


def _prepare_join_side(orders: DataFrame, side: str) -> DataFrame:
    orders = orders.withColumn("city", empty_to_null(F.col("city")))
    return orders.select(
        "order_id", F.struct(*_COMPARED_COLUMNS, "delivery_time_min").alias(side)
    )


def _differs(column_name: str) -> Column:
    stream_value = F.col("stream")[column_name]
    batch_value = F.col("batch")[column_name]
    if column_name in schemas.ORDER_TIMES.names:
        return F.unix_seconds(stream_value) != F.unix_seconds(batch_value)
    return ~stream_value.eqNullSafe(batch_value)
