"""Cast string-typed orders to the raw layer's schema and profile cast failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from doorstep import schemas
from doorstep.functions import text
from doorstep.functions.structs import aggregate_to_rows, expand_struct_once

# Columns that a CSV batch may omit.
OPTIONAL_COLUMNS = ("driver_age", "driver_rating", "order_amount")

_PARSERS = {
    schemas.TEXT: text.empty_to_null,
    schemas.LONG: text.parse_truncated_int,
    schemas.DOUBLE: text.parse_number_or_nan,
    schemas.DATE: text.parse_date,
    schemas.TIMESTAMP: text.parse_timestamp,
}


def cast_orders(text_orders: DataFrame) -> DataFrame:
    """Cast string columns to the raw order schema by name. Unparseable values become null."""
    order_struct = F.struct(
        [_cast_field(field).alias(field.name) for field in schemas.RAW_ORDER]
    )
    return text_orders.select(expand_struct_once(order_struct))


def count_cast_failures(text_orders: DataFrame) -> DataFrame:
    """Count missing, parsed and failed values per non-string column of :func:`cast_orders`."""

    def build_field_counts(field: StructField) -> Column:
        non_empty_count = F.count(text.empty_to_null(F.col(field.name)))
        parsed_count = F.count(_cast_field(field))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (F.count("*") - non_empty_count).alias("missing_cells"),
            parsed_count.alias("cast_cells"),
            (non_empty_count - parsed_count).alias("failed_cells"),
        )

    field_counts = [
        build_field_counts(field)
        for field in schemas.RAW_ORDER
        if field.dataType != schemas.TEXT
    ]
    return aggregate_to_rows(text_orders, field_counts)


def _cast_field(field: StructField) -> Column:
    return _PARSERS[field.dataType](F.col(field.name)).cast(field.dataType)
