"""SQL access to the warehouse: Spark views, and database export and import."""

import logging

from pyspark.sql import DataFrame

from doorstep.sources.database import Database
from doorstep.warehouse.marts import STAGING_VIEW, Marts, build_staging_orders
from doorstep.warehouse.star import DATE, DIMENSIONS, FACT_TABLE, Warehouse

log = logging.getLogger(__name__)


def get_published_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the five star schema tables and both marts, keyed by name."""
    return warehouse.snapshot().tables() | Marts(warehouse).tables()


def create_views(warehouse: Warehouse) -> None:
    """Register the star schema, staging view and marts as temporary views for ``spark.sql``."""
    staging = {STAGING_VIEW: build_staging_orders(warehouse.snapshot())}
    for name, df in (get_published_tables(warehouse) | staging).items():
        df.createOrReplaceTempView(name)


def publish(warehouse: Warehouse, database: Database) -> None:
    """Overwrite the star schema and mart tables in the database, for dashboard tools to query."""
    for name, df in get_published_tables(warehouse).items():
        database.replace(name, df)
        log.info("published %s", name)


def import_star(warehouse: Warehouse, database: Database) -> dict[str, int]:
    """Overwrite the star schema from a database, preserving keys; return each table's row count."""
    partition_columns = {dimension.table: dimension.key for dimension in DIMENSIONS} | {
        FACT_TABLE: DATE.key
    }
    source_tables = {
        name: database.read(
            warehouse.spark, name, table.schema, partition_columns[name]
        )
        for name, table in warehouse.tables.items()
    }
    warehouse.recreate()
    row_counts = {
        name: warehouse.tables[name].overwrite(df) for name, df in source_tables.items()
    }
    log.info("rows imported into %s: %s", warehouse.root, row_counts)
    return row_counts
