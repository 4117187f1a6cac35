"""Validate curated orders against the star schema's constraints and prepare them for loading."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.functions.numbers import nan_to_null, total
from doorstep.functions.text import concat_matching_names
from doorstep.functions.times import utc_hour, utc_weekday
from doorstep.lake.cleansing import cleanse, is_valid
from doorstep.operators.joins import union_all
from doorstep.rules import MAX_TEXT_LENGTH

_REQUIRED_COLUMNS = ("restaurant_id", "city")
_LENGTH_LIMITED_COLUMNS = (
    "order_id",
    "restaurant_id",
    "driver_id",
    "city",
    "vehicle_type",
)


def violation_conditions() -> dict[tuple[str, str], Column]:
    """Map each (check, column) constraint to a condition that is true when an order violates it."""
    length_violations = {
        ("max_length", name): (F.length(name) > MAX_TEXT_LENGTH).eqNullSafe(True)
        for name in _LENGTH_LIMITED_COLUMNS
    }
    return {
        ("not_null", name): F.isnull(name) for name in _REQUIRED_COLUMNS
    } | length_violations


def is_loadable() -> Column:
    return ~reduce(operator.or_, violation_conditions().values())


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns; the warehouse uses only null for missing values."""
    double_columns = [
        field.name for field in df.schema if field.dataType == schemas.DOUBLE
    ]
    return df.withColumns({name: nan_to_null(name) for name in double_columns})


def prepare_for_load(orders: DataFrame) -> DataFrame:
    """Add the UTC hour and weekday at which each order was placed, and replace NaN with null."""
    return without_nan(orders).withColumns(
        {"hour": utc_hour("time_ordered"), "day_of_week": utc_weekday("time_ordered")}
    )


def get_loadable_orders(curated: DataFrame) -> DataFrame:
    return prepare_for_load(curated.filter(is_loadable()))


def get_rejected_orders(curated: DataFrame) -> DataFrame:
    """The other orders, with ``reasons`` like ``not_null(city),max_length(driver_id)``."""
    violations = {
        f"{check}({name})": condition
        for (check, name), condition in violation_conditions().items()
    }
    return curated.filter(~is_loadable()).withColumn(
        "reasons", concat_matching_names(violations)
    )


def count_rows_by_stage(raw: DataFrame) -> DataFrame:
    """Count the raw, invalid, duplicate, curated, unloadable and fact rows per order date."""
    raw_counts = raw.groupBy("order_date").agg(
        F.count("*").alias("raw"), F.count_if(is_valid()).alias("valid")
    )
    cleansed = cleanse(raw)
    curated_counts = cleansed.groupBy("order_date").agg(
        F.count("*").alias("curated"), F.count_if(is_loadable()).alias("facts")
    )
    stage_counts = union_all([raw_counts, curated_counts])
    return stage_counts.groupBy("order_date").agg(
        total("raw").alias("raw_rows"),
        (total("raw") - total("valid")).alias("invalid_rows"),
        (total("valid") - total("curated")).alias("duplicate_rows"),
        total("curated").alias("curated_rows"),
        (total("curated") - total("facts")).alias("unloadable_rows"),
        total("facts").alias("fact_rows"),
    )
