"""The star schema: dimension definitions, snapshots and the five stored tables."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep import schemas
from doorstep.sources.datasets import read_table, table_path
from doorstep.sources.parquet import empty_dataframe
from doorstep.sources.versioned import GRACE_PERIOD, Version, VersionedTable


@dataclass(frozen=True)
class Dimension:
    """A dimension whose natural key and attributes use the same column names as the orders."""

    name: str
    schema: StructType
    natural_key: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The surrogate key column name, shared by the dimension and fact tables."""
        return f"{self.name}_key"

    @property
    def attributes(self) -> list[str]:
        return [
            name
            for name in self.schema.names
            if name not in (self.key, *self.natural_key)
        ]

    def label(self) -> Column:
        """Format the natural key as a string like ``2025-03-05 07``; null if any part is null."""
        parts = []
        for name in self.natural_key:
            text = F.col(name).cast("string")
            if self.schema[name].dataType == schemas.INT:
                text = F.lpad(text, F.greatest(F.length(text), F.lit(2)), "0")
            parts += [F.lit(" "), text]
        return F.concat(*parts[1:])


RESTAURANT = Dimension("restaurant", schemas.DIM_RESTAURANT, ("restaurant_id",))
DRIVER = Dimension("driver", schemas.DIM_DRIVER, ("driver_id",))
ZONE = Dimension("zone", schemas.DIM_ZONE, ("city",))
DATE = Dimension("date", schemas.DIM_DATE, ("order_date", "hour"))
DIMENSIONS = (RESTAURANT, DRIVER, ZONE, DATE)

FACT_TABLE = "fact_order"
TABLE_NAMES = (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE)


@dataclass(frozen=True)
class StarSchema:
    """A point-in-time snapshot of the four dimension tables and the fact table."""

    dim_restaurant: DataFrame
    dim_driver: DataFrame
    dim_zone: DataFrame
    dim_date: DataFrame
    fact_order: DataFrame

    def members(self, dimension: Dimension) -> DataFrame:
        return getattr(self, dimension.table)

    def with_zone_and_date(self, df: DataFrame) -> DataFrame:
        """Add city, date, hour and weekday. The inner joins drop rows with null or orphaned keys."""
        return df.join(self.dim_zone, ZONE.key).join(self.dim_date, DATE.key)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the star schema stored as plain Parquet in ``data_dir``."""
    return StarSchema(
        **{name: read_table(spark, data_dir, name) for name in TABLE_NAMES}
    )


class Warehouse:
    """A writable star schema, with its marts and audit tables, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = {
            dim.table: VersionedTable(
                spark, self.path_of(dim.table), dim.schema, [dim.key]
            )
            for dim in DIMENSIONS
        }
        self.tables[FACT_TABLE] = VersionedTable(
            spark, self.path_of(FACT_TABLE), schemas.FACT_ORDER, key=["order_id"]
        )
        # Drivers inserted by the stream, whose attributes a batch load has yet to backfill.
        self.provisional_drivers = VersionedTable(
            spark,
            self.path_of("provisional_drivers"),
            schemas.schema(driver_id=schemas.TEXT),
        )

    @property
    def facts(self) -> VersionedTable:
        return self.tables[FACT_TABLE]

    def path_of(self, dataset: str) -> str:
        return f"{self.root}/{dataset}"

    def start_from(self, data_dir: str) -> None:
        """Initialize from the star schema in ``data_dir``. The source files are never modified."""
        for name, table in self.tables.items():
            table.start_from(table_path(data_dir, name))

    def recreate(self) -> None:
        """Truncate the star schema and provisional drivers, facts first for referential integrity."""
        for table in reversed(self.tables.values()):
            table.truncate()
        self.provisional_drivers.truncate()

    def purge(self, grace_period: timedelta = GRACE_PERIOD) -> None:
        """Remove the files that this run wrote and replaced at least ``grace_period`` ago."""
        for table in (*self.tables.values(), self.provisional_drivers):
            table.purge(grace_period)

    def snapshot(self, fact_version: Version | None = None) -> StarSchema:
        """Return the star schema with the latest facts, or those of ``fact_version`` if given.

        Facts are read first: dimensions only grow, so a concurrent load leaves no orphaned keys.
        """
        facts = self.facts.scan((fact_version or self.facts.version).files).drop(
            "_version"
        )
        return replace(self.dimensions(), fact_order=facts)

    def dimensions(self) -> StarSchema:
        """Return the star schema with an empty fact table, so loads avoid listing fact files."""
        dimension_tables = {
            dim.table: self.tables[dim.table].read() for dim in DIMENSIONS
        }
        return StarSchema(
            **dimension_tables,
            fact_order=empty_dataframe(self.spark, schemas.FACT_ORDER),
        )
