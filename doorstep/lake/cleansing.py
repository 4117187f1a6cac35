"""Validate, deduplicate and enrich raw orders, and report the rejected rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.functions.geo import is_valid_coordinate
from doorstep.functions.numbers import nan_to_null
from doorstep.functions.text import empty_to_null, concat_matching_names
from doorstep.functions.trips import trip_distance_km, trip_measures
from doorstep.operators.joins import find_rows_with_duplicate_keys
from doorstep.operators.ranking import all_but_first_per_group, first_per_group
from doorstep.rules import IMPLAUSIBLE_DISTANCE_KM

MAX_RATING = 5


def rejection_rules(strict: bool = False) -> dict[str, Column]:
    """Map each reason for rejecting a raw row to a predicate that is never null.

    With ``strict``, also include :func:`implausibility_rules`.
    """
    coordinates = [nan_to_null(name) for name in schemas.COORDINATES.names]
    required = [
        "order_id",
        "driver_id",
        "order_date",
        *schemas.ORDER_TIMES.names,
        *coordinates,
    ]
    in_range = is_valid_coordinate(*coordinates[:2]) & is_valid_coordinate(
        *coordinates[2:]
    )
    return {
        "missing_required": reduce(operator.or_, map(F.isnull, required)),
        "coordinate_range": in_range.eqNullSafe(False),
        "rating_range": F.col("driver_rating").between(0, MAX_RATING).eqNullSafe(False),
        **(implausibility_rules() if strict else {}),
    }


def implausibility_rules() -> dict[str, Column]:
    """Return predicates that flag complete but implausible orders, which are kept by default."""
    in_sequence = F.col("time_picked").between(
        F.col("time_ordered"), F.col("time_delivered")
    )
    return {
        "time_order": in_sequence.eqNullSafe(False),
        "distance_range": (trip_distance_km() > IMPLAUSIBLE_DISTANCE_KM).eqNullSafe(
            True
        ),
    }


def is_valid(strict: bool = False) -> Column:
    return ~reduce(operator.or_, rejection_rules(strict).values())


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate by order id, keeping the row with the smallest amount.

    All other columns break ties, so the result is independent of row order and deterministic
    across runs and task retries.
    """
    return first_per_group(orders, ["order_id"], _dedup_sort_order(orders))


def cleanse(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Drop invalid rows and deduplicate. Empty cities and ages that overflow int32 become null."""
    return deduplicate_orders(raw.filter(is_valid(strict))).withColumns(
        {
            "driver_age": F.col("driver_age").try_cast("int"),
            "city": empty_to_null(F.col("city")),
        }
    )


def enrich(cleansed: DataFrame) -> DataFrame:
    """Add distance, preparation and delivery minutes, and the late flag."""
    return cleansed.withColumns(trip_measures())


def curate(raw: DataFrame) -> DataFrame:
    """Cleanse and enrich ``raw`` without writing intermediate layers."""
    return enrich(cleanse(raw))


def get_rejected_rows(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return every row that :func:`cleanse` drops, unchanged, with a ``reasons`` column."""
    is_valid_row = is_valid(strict)
    invalid_rows = raw.filter(~is_valid_row).withColumn(
        "reasons", concat_matching_names(rejection_rules(strict))
    )
    duplicates = find_rows_with_duplicate_keys(raw.filter(is_valid_row), "order_id")
    dropped_duplicates = all_but_first_per_group(
        duplicates, ["order_id"], _dedup_sort_order(raw)
    )
    return invalid_rows.unionByName(
        dropped_duplicates.withColumn("reasons", F.lit("duplicate"))
    )


def _dedup_sort_order(orders: DataFrame) -> list[Column]:
    tiebreakers = [
        name for name in orders.columns if name not in ("order_id", "order_amount")
    ]
    return [F.asc_nulls_last(name) for name in ["order_amount", *tiebreakers]]
