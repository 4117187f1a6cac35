"""Event stitching: aggregate an order's lifecycle events into one row with three timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.functions.trips import trip_measures
from doorstep.rules import MILESTONES


def when_status(status: str, value: Column) -> Column:
    """Return ``value`` for events with the given status, else null so aggregates skip them."""
    return F.when(F.col("status") == status, value)


def latest_milestones() -> list[Column]:
    """Build aggregates that select each milestone's latest event, so corrections are applied."""
    return [
        F.max(_event_struct(status, "event_time", "msg_offset")).alias(status)
        for status in MILESTONES
    ]


def first_milestones() -> list[Column]:
    """Build aggregates that select each milestone's first message, so results never change."""
    return [
        F.min(_event_struct(status, "msg_offset", "event_time")).alias(status)
        for status in MILESTONES
    ]


def build_completed_orders(milestones: DataFrame, *extra_columns: str) -> DataFrame:
    """Return orders that have all three milestones, with details from their ``placed`` event."""
    time_columns = [
        F.col(f"{status}.event_time").alias(name)
        for status, name in zip(MILESTONES, schemas.ORDER_TIMES.names, strict=True)
    ]
    detail_columns = [f"placed.{name}" for name in schemas.ORDER_DETAILS.names]
    completed = milestones.dropna(subset=list(MILESTONES))
    orders = completed.select(
        "order_id", *extra_columns, *detail_columns, *time_columns
    )
    return orders.withColumns(trip_measures())


def stitch_orders(events: DataFrame) -> DataFrame:
    """Stitch events into orders in batch mode, matching the streaming query's final result."""
    return build_completed_orders(events.groupBy("order_id").agg(*latest_milestones()))


def _event_struct(status: str, *sort_columns: str) -> Column:
    detail_columns = schemas.ORDER_DETAILS.names if status == "placed" else []
    return when_status(status, F.struct(*sort_columns, *detail_columns))
