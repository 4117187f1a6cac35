"""Builders for small test inputs. All orders, people and places in the tests are synthetic."""

import csv
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep import schemas
from doorstep.lake.cleansing import curate
from doorstep.lake.export import EXPORT_COLUMNS
from doorstep.lake.jobs import SourceExport
from doorstep.rules import LIFECYCLE
from doorstep.sources.datasets import TABLES, table_path
from doorstep.warehouse.star import TABLE_NAMES, StarSchema

NAN = float("nan")
INFINITY = float("inf")
NOON = datetime(2025, 3, 10, 12)

_FILES_PER_TABLE = 3

DEFAULT_ORDER_DETAILS = {
    "restaurant_id": "REST_4p00_61p00",
    "driver_id": "DEL1",
    "city": "Port Velmora",
    "restaurant_lat": 4.0,
    "restaurant_lon": 61.0,
    "delivery_lat": 4.05,
    "delivery_lon": 61.05,
}


def at(minutes: float, start: datetime = NOON) -> datetime:
    return start + timedelta(minutes=minutes)


def make_raw_order(order_id: str | None, **changes) -> dict:
    defaults = {
        "order_id": order_id,
        "driver_age": 30,
        "driver_rating": 4.5,
        "order_type": "Meal",
        "vehicle_type": "scooter",
        "order_date": NOON.date(),
        "time_ordered": at(0),
        "time_picked": at(15),
        "time_delivered": at(45),
        "order_amount": 100.0,
    }
    return defaults | DEFAULT_ORDER_DETAILS | changes


def make_fact(order_id: str | None, **changes) -> dict:
    keys = dict.fromkeys(("restaurant_key", "driver_key", "zone_key", "date_key"), 1)
    measures = {
        "distance_km": 5.0,
        "prep_time_min": 15.0,
        "delivery_time_min": 30.0,
        "order_amount": 100.0,
        "is_late": False,
    }
    return {"order_id": order_id} | keys | measures | changes


def make_payload(
    order_id: str | None, status: str | None, event_time: datetime, **changes
) -> str:
    event = {
        "order_id": order_id,
        "status": status,
        "timestamp": event_time.isoformat("T", "seconds"),
    }
    return json.dumps(event | DEFAULT_ORDER_DETAILS | changes)


def lifecycle(
    order_id: str, start: datetime = NOON, **changes
) -> list[tuple[datetime, str]]:
    """Return an order's four status events, ten minutes apart, as (arrival time, payload) pairs."""
    times = [at(10 * step, start) for step in range(len(LIFECYCLE))]
    steps = zip(LIFECYCLE, times, strict=True)
    return [
        (time, make_payload(order_id, status, time, **changes))
        for status, time in steps
    ]


def make_messages(
    arrivals: Iterable[tuple[datetime, str | None]], first_offset: int = 0
) -> list[dict]:
    return [
        {"msg_offset": offset, "received_at": received_at, "value": value}
        for offset, (received_at, value) in enumerate(arrivals, first_offset)
    ]


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from rows. Missing columns are null; naive timestamps are treated as UTC."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def messages(
    spark: SparkSession, arrivals: Iterable[tuple], first_offset: int = 0
) -> DataFrame:
    return make_df(
        spark, schemas.MESSAGE, make_messages(arrivals, first_offset)
    ).coalesce(2)


def make_star(spark: SparkSession, **tables: Iterable[Mapping]) -> StarSchema:
    """Build a star schema in which each dimension defaults to a single row with key 1."""
    defaults = {
        "dim_restaurant": [{"restaurant_key": 1} | DEFAULT_ORDER_DETAILS],
        "dim_driver": [{"driver_key": 1} | make_raw_order(None)],
        "dim_zone": [{"zone_key": 1} | DEFAULT_ORDER_DETAILS],
        "dim_date": [{"date_key": 1, "order_date": date(2025, 3, 10), "hour": 12}],
        "fact_order": [],
    }
    table_rows = defaults | tables
    return StarSchema(
        **{name: make_df(spark, TABLES[name], table_rows[name]) for name in TABLE_NAMES}
    )


def curated(spark: SparkSession, *raw_orders: Mapping) -> DataFrame:
    return curate(make_df(spark, schemas.RAW_ORDER, raw_orders))


def write_rows(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with timezone-naive timestamps, matching the input tables."""
    table = _to_arrow_table(schema, rows)
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.cast(pa.schema(naive_fields)), path)


def write_data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write a data folder with the given rows; unspecified tables are empty.

    Each table is split into several files so that reads span multiple tasks and micro-batches.
    """
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        rows_per_file = len(rows) // _FILES_PER_TABLE + 1
        for offset in range(0, len(rows) or 1, rows_per_file):
            path = Path(table_path(str(folder), name), f"part-{offset}.parquet")
            write_rows(path, schema, rows[offset : offset + rows_per_file])
    return str(folder)


def write_csv(
    path: Path, column_mapping: Mapping[str, str], rows: Iterable[Mapping]
) -> None:
    """Write rows to a CSV file. ``column_mapping`` maps header names to row keys."""
    path.parent.mkdir(parents=True, exist_ok=True)
    csv_rows = [[row[name] for name in column_mapping.values()] for row in rows]
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows([list(column_mapping), *csv_rows])


def write_export(folder: Path, raw_orders: Sequence[Mapping]) -> SourceExport:
    """Write a source CSV and dispatch log that produce ``raw_orders`` when ingested."""
    write_csv(folder / "export" / "orders.csv", EXPORT_COLUMNS, raw_orders)
    write_rows(folder / "dispatch_log.parquet", schemas.DISPATCH, raw_orders)
    return SourceExport(str(folder / "export"), str(folder / "dispatch_log.parquet"))


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
