"""Stream completed orders into the star schema, so reports don't wait for the daily run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.functions.times import utc_date
from doorstep.operators.joins import union_all
from doorstep.rules import MAX_TEXT_LENGTH
from doorstep.sources.parquet import empty_dataframe
from doorstep.streaming.subscription import BatchHandler
from doorstep.warehouse.dimensions import mark_provisional_drivers
from doorstep.warehouse.intake import prepare_for_load
from doorstep.warehouse.jobs import upsert_orders
from doorstep.warehouse.star import Warehouse


def to_warehouse(warehouse: Warehouse) -> BatchHandler:
    """Return a sink that upserts each batch of assembled orders, loading dimension rows first."""

    def load_batch(assembled_orders: DataFrame, batch_name: str) -> None:
        orders = to_loadable_orders(assembled_orders)
        mark_provisional_drivers(warehouse, orders)
        upsert_orders(warehouse, orders, batch_name)

    return load_batch


def to_loadable_orders(assembled_orders: DataFrame) -> DataFrame:
    """Conform assembled orders to the warehouse load schema. Fields not in the messages are null.

    An invalid text value doesn't reject a streamed order: the value becomes null, as does the
    fact's corresponding foreign key. Only orders left without an ID are dropped.
    """
    cleaned_columns = {
        name: F.when(F.length(name).between(1, MAX_TEXT_LENGTH), F.col(name))
        for name in ("order_id", *schemas.ORDER_PARTIES.names)
    }
    has_coordinates = F.isnotnull("restaurant_lat") & F.isnotnull("restaurant_lon")
    cleaned_columns["restaurant_id"] = F.when(
        has_coordinates, cleaned_columns["restaurant_id"]
    )
    orders = assembled_orders.withColumns(cleaned_columns).withColumn(
        "order_date", utc_date("time_ordered")
    )
    empty_curated_df = empty_dataframe(
        assembled_orders.sparkSession, schemas.CURATED_ORDER
    )
    return prepare_for_load(
        union_all([empty_curated_df, orders.dropna(subset="order_id")])
    )
