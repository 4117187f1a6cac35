"""Explicit schemas for all datasets. No job uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Merge schemas and named columns. A repeated column keeps its position with the last type."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


COORDINATES = schema(
    restaurant_lat=DOUBLE,
    restaurant_lon=DOUBLE,
    delivery_lat=DOUBLE,
    delivery_lon=DOUBLE,
)
ORDER_TIMES = schema(
    time_ordered=TIMESTAMP, time_picked=TIMESTAMP, time_delivered=TIMESTAMP
)
TRIP_MEASURES = schema(
    distance_km=DOUBLE, prep_time_min=DOUBLE, delivery_time_min=DOUBLE, is_late=BOOLEAN
)

# Data lake layers.
EXPORT_LINE = schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
EXPORTED_ORDER = schema(
    schema(order_id=TEXT, driver_id=TEXT, driver_age=INT, driver_rating=DOUBLE),
    COORDINATES,
    order_type=TEXT,
    vehicle_type=TEXT,
)
DISPATCH = schema(
    schema(order_id=TEXT, city=TEXT, order_date=DATE), ORDER_TIMES, order_amount=DOUBLE
)
CLEANSED_ORDER = schema(EXPORTED_ORDER, schema(restaurant_id=TEXT), DISPATCH)
RAW_ORDER = schema(CLEANSED_ORDER, driver_age=LONG)
RAW_ORDER_TEXT = schema(**dict.fromkeys(RAW_ORDER.names, TEXT))
CURATED_ORDER = schema(CLEANSED_ORDER, TRIP_MEASURES)

# Order lifecycle topic.
MESSAGE = schema(msg_offset=LONG, received_at=TIMESTAMP, value=TEXT)
ORDER_PARTIES = schema(restaurant_id=TEXT, driver_id=TEXT, city=TEXT)
ORDER_DETAILS = schema(ORDER_PARTIES, COORDINATES)
EVENT_PAYLOAD = schema(
    schema(order_id=TEXT, status=TEXT, timestamp=TEXT), ORDER_DETAILS
)
EVENT = schema(
    schema(msg_offset=LONG, received_at=TIMESTAMP),
    schema(order_id=TEXT, status=TEXT, event_time=TIMESTAMP),
    ORDER_DETAILS,
)
STITCHED_ORDER = schema(
    schema(order_id=TEXT), ORDER_DETAILS, ORDER_TIMES, TRIP_MEASURES
)
STREAMED_ORDER = schema(STITCHED_ORDER, order_date=DATE)

# Star schema.
DIM_RESTAURANT = schema(
    restaurant_key=LONG,
    restaurant_id=TEXT,
    restaurant_lat=DOUBLE,
    restaurant_lon=DOUBLE,
    city=TEXT,
)
DIM_DRIVER = schema(
    driver_key=LONG,
    driver_id=TEXT,
    driver_age=INT,
    driver_rating=DOUBLE,
    vehicle_type=TEXT,
)
DIM_ZONE = schema(zone_key=LONG, city=TEXT)
DIM_DATE = schema(date_key=LONG, order_date=DATE, hour=INT, day_of_week=TEXT)
FACT_MEASURES = schema(
    distance_km=DOUBLE,
    prep_time_min=DOUBLE,
    delivery_time_min=DOUBLE,
    order_amount=DOUBLE,
    is_late=BOOLEAN,
)
FACT_ORDER = schema(
    schema(
        order_id=TEXT,
        restaurant_key=LONG,
        driver_key=LONG,
        zone_key=LONG,
        date_key=LONG,
    ),
    FACT_MEASURES,
)
