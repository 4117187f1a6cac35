"""Validate the headers of the source system's CSV export and convert it to raw orders.

The export is represented as ``(file_name, line_no, line_text)`` rows, so a large file can be
processed in parallel across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.functions.geo import restaurant_id_at
from doorstep.functions.text import (
    csv_cells,
    empty_to_null,
    parse_number,
    parse_whole_int,
)
from doorstep.lake.cleansing import deduplicate_orders
from doorstep.operators.joins import join_skewed_lookup
from doorstep.sources.scratch import materialize

# Required export header names, mapped to their column names in the lake.
EXPORT_COLUMNS = {
    "ID": "order_id",
    "Delivery_person_ID": "driver_id",
    "Delivery_person_Age": "driver_age",
    "Delivery_person_Ratings": "driver_rating",
    "Restaurant_latitude": "restaurant_lat",
    "Restaurant_longitude": "restaurant_lon",
    "Delivery_location_latitude": "delivery_lat",
    "Delivery_location_longitude": "delivery_lon",
    "Type_of_order": "order_type",
    "Type_of_vehicle": "vehicle_type",
}

_PARSERS = {
    schemas.TEXT: empty_to_null,
    schemas.INT: parse_whole_int,
    schemas.DOUBLE: parse_number,
}


def inspect_headers(lines: DataFrame) -> DataFrame:
    """Return each file's missing columns, extra column count and required column positions.

    The result is materialized so that Spark has size statistics when joining it to the lines.
    """
    header_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        F.min_by("line_text", "line_no").alias("header"),
        F.count_if(F.col("line_text") != "").alias("filled"),
    )
    header_names = F.col("cells")
    required = F.lit(list(EXPORT_COLUMNS))
    missing = F.array_except(required, header_names)
    headers = header_lines.withColumn("cells", csv_cells(F.col("header"))).select(
        "file_name",
        (F.size(missing) == 0).alias("accepted"),
        F.array_join(missing, ",").alias("missing_columns"),
        F.size(F.filter(header_names, lambda name: ~name.isin(*EXPORT_COLUMNS))).alias(
            "extra_columns"
        ),
        (F.col("filled") - (F.col("header") != "").cast("int")).alias("data_lines"),
        "header_line_no",
        F.transform(required, lambda name: _index_of(name, header_names)).alias(
            "positions"
        ),
    )
    return materialize(headers, "headers")


def parse_export(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse accepted files into one order per data line. Invalid or empty values become null."""
    accepted_headers = headers.filter("accepted").select(
        "file_name", "header_line_no", "positions"
    )
    records = (
        lines.filter(F.col("line_text") != "")
        .join(accepted_headers, "file_name")
        .filter(F.col("line_no") != F.col("header_line_no"))
        .withColumn("cells", csv_cells(F.col("line_text")))
    )
    fields = [schemas.EXPORTED_ORDER[name] for name in EXPORT_COLUMNS.values()]
    columns = [
        _PARSERS[field.dataType](F.get("cells", F.col("positions")[index])).alias(
            field.name
        )
        for index, field in enumerate(fields)
    ]
    return records.select("file_name", "line_no", *columns)


def to_raw_orders(exported: DataFrame, dispatch_log: DataFrame) -> DataFrame:
    """Add the restaurant id, plus city, timestamps and amount where the dispatch log matches."""
    dispatch_lookup = deduplicate_orders(
        dispatch_log.filter(F.col("order_id").isNotNull())
    )
    restaurant_id = restaurant_id_at(F.col("restaurant_lat"), F.col("restaurant_lon"))
    orders = join_skewed_lookup(exported, dispatch_lookup, ["order_id"]).withColumn(
        "restaurant_id", restaurant_id
    )
    return orders.select(schemas.RAW_ORDER.names)


def _index_of(name: Column, header_names: Column) -> Column:
    return (F.array_position(header_names, name) - 1).cast("int")
