"""Insert-only (SCD Type 0) dimensions: a member keeps the attributes it was first loaded with.

The exception is drivers first seen in streamed messages, which carry no driver attributes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.joins import union_all
from doorstep.operators.numbering import add_row_numbers
from doorstep.operators.ranking import first_per_group
from doorstep.session import run_concurrently
from doorstep.sources.scratch import materialize_with_count, materialize_with_metrics
from doorstep.warehouse.star import DIMENSIONS, DRIVER, Dimension, StarSchema, Warehouse

# Surrogate key name -> maximum value in use. Keys with no values are omitted.
MaxKeys = Mapping[str, int]

_MEMBER_KEY = ["dimension", "natural_key"]


@dataclass(frozen=True)
class NewMembers:
    """Rows to insert into a dimension, with extra ``dimension`` and ``natural_key`` columns."""

    dimension: Dimension
    rows: DataFrame
    count: int


def find_missing_members(
    star: StarSchema, orders: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return one row per ``dimension`` and ``natural_key`` found in ``orders`` but not in ``star``.

    The member's columns are in a struct named after its dimension, and all come from its order
    with the lowest ID. Orders are deduplicated to members before the shuffle, so a high-volume
    restaurant or city contributes only one row to the join.
    """
    incoming_members = union_all(_extract_members(orders, dim) for dim in dimensions)
    existing_members = union_all(
        star.members(dim).select(*_member_key_columns(dim)) for dim in dimensions
    )
    return incoming_members.join(existing_members, _MEMBER_KEY, "left_anti")


def build_new_members(
    star: StarSchema,
    orders: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    reserved_keys: MaxKeys | None = None,
) -> list[NewMembers]:
    """Assign consecutive surrogate keys to each dimension's missing members, in natural key order.

    Keys start after the maximum stored or reserved key, whichever is larger.
    Assignment is deterministic, so a rerun on the same data produces the same keys.
    """
    count_metrics = {
        dimension.name: F.count(dimension.name) for dimension in dimensions
    }
    missing_members, counts = materialize_with_metrics(
        find_missing_members(star, orders, dimensions), "members", count_metrics
    )
    existing_keys = union_all(star.members(dim).select(dim.key) for dim in dimensions)
    max_keys = [get_max_keys(existing_keys), reserved_keys or {}]

    def assign_surrogate_keys(dimension: Dimension) -> NewMembers:
        members = missing_members.filter(F.col("dimension") == dimension.name)
        keyed_members = add_row_numbers(
            members.select(*_MEMBER_KEY, f"{dimension.name}.*"),
            counts[dimension.name],
            order_by=["natural_key"],
            name=dimension.key,
            after=max(
                (keys[dimension.key] for keys in max_keys if dimension.key in keys),
                default=0,
            ),
        )
        return NewMembers(dimension, keyed_members, counts[dimension.name])

    return [assign_surrogate_keys(dimension) for dimension in dimensions]


def insert_missing_members(
    warehouse: Warehouse,
    orders: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    reserved_keys: MaxKeys | None = None,
) -> dict[str, int]:
    """Append missing members to the dimensions and return the inserted row count per table."""

    def append_members(members: NewMembers) -> int:
        table = warehouse.tables[members.dimension.table]
        return table.append(members.rows) if members.count else 0

    new_members = build_new_members(
        warehouse.dimensions(), orders, dimensions, reserved_keys
    )
    append_tasks = {
        members.dimension.table: partial(append_members, members)
        for members in new_members
    }
    return run_concurrently(warehouse.spark, append_tasks)


def mark_provisional_drivers(warehouse: Warehouse, orders: DataFrame) -> None:
    """Mark new drivers as provisional before loading ``orders`` that have no driver attributes."""
    new_drivers = orders.select("driver_id").dropna().distinct()
    for table in (warehouse.tables[DRIVER.table], warehouse.provisional_drivers):
        new_drivers = new_drivers.join(table.read(), "driver_id", "left_anti")
    new_drivers, count = materialize_with_count(new_drivers, "unknown-drivers")
    if count:
        warehouse.provisional_drivers.append(new_drivers)


def backfill_provisional_drivers(warehouse: Warehouse, orders: DataFrame) -> None:
    """Backfill provisional drivers' attributes once from their first order, keeping their keys."""
    provisional_table = warehouse.provisional_drivers
    driver_table = warehouse.tables[DRIVER.table]
    if not provisional_table.version.files:
        return
    provisional_drivers = provisional_table.read()
    driver_keys = (
        driver_table.read()
        .join(provisional_drivers, "driver_id", "left_semi")
        .select(DRIVER.key, "driver_id")
    )
    first_orders = first_per_group(orders, DRIVER.natural_key, ["order_id"])
    backfilled_drivers, count = materialize_with_count(
        first_orders.join(driver_keys, "driver_id").select(DRIVER.schema.names),
        "settled-drivers",
    )
    if count:
        driver_table.upsert(backfilled_drivers)
        provisional_table.overwrite(
            provisional_drivers.join(backfilled_drivers, "driver_id", "left_anti")
        )


def get_max_keys(keys_df: DataFrame) -> MaxKeys:
    """Return the maximum of each surrogate key column, omitting columns with no values."""
    max_row = keys_df.agg(
        *[F.max(name).alias(name) for name in keys_df.columns]
    ).first()
    return {
        name: value for name, value in max_row.asDict().items() if value is not None
    }


def _extract_members(orders: DataFrame, dimension: Dimension) -> DataFrame:
    """Extract one dimension's members. Narrow scans are faster than sorting all dimensions at once."""
    orders_with_key = orders.dropna(subset=dimension.natural_key)
    if dimension.attributes:
        members = first_per_group(orders_with_key, dimension.natural_key, ["order_id"])
    else:
        members = orders_with_key.select(*dimension.natural_key).distinct()
    member_struct = F.struct(*dimension.natural_key, *dimension.attributes)
    return members.select(
        *_member_key_columns(dimension), member_struct.alias(dimension.name)
    )


def _member_key_columns(dimension: Dimension) -> list[Column]:
    return [
        F.lit(dimension.name).alias("dimension"),
        dimension.label().alias("natural_key"),
    ]
