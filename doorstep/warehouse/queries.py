"""Warehouse queries over a data folder. Loads go to a scratch warehouse, never to the folder."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.lake.jobs import read_curated, read_for_loading
from doorstep.lake.sandbox import (
    create_curated_lake,
    materialize_curated_orders,
    build_curated_orders,
)
from doorstep.operators.joins import union_all
from doorstep.session import run_concurrently
from doorstep.sources.datasets import read_table
from doorstep.sources.layers import overwrite_partitions
from doorstep.sources.parquet import read_parquet
from doorstep.sources.scratch import scratch_folder
from doorstep.warehouse import checks, dimensions, facts, intake, jobs, marts
from doorstep.warehouse.history import build_driver_versions, find_outdated_drivers
from doorstep.warehouse.sandbox import create_sandbox_warehouse
from doorstep.warehouse.star import (
    DATE,
    DRIVER,
    RESTAURANT,
    ZONE,
    Dimension,
    Warehouse,
    read_star,
)

_RESOLVED_FACT_COLUMNS = (
    "order_id",
    "restaurant_id",
    "restaurant_lat",
    "restaurant_lon",
    "restaurant_city",
    "driver_id",
    *DRIVER.attributes,
    "city",
    *DATE.natural_key,
    *DATE.attributes,
    *schemas.FACT_MEASURES.names,
)


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the curated layer; return facts joined to their dimensions."""
    warehouse = _rebuild_warehouse(data_dir, _read_curated_layer(spark, data_dir))
    return facts.join_facts_to_dimensions(warehouse.snapshot()).select(
        *_RESOLVED_FACT_COLUMNS
    )


def warehouse_load_with_stale_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild after a partition overwrite has left stale duplicates, and return all facts."""
    lake = create_curated_lake(spark, data_dir)
    warehouse = create_sandbox_warehouse(spark, data_dir)
    overwrite_partitions(
        build_curated_orders(spark, data_dir, "raw_orders_next"), lake.curated
    )
    jobs.rebuild(warehouse, read_for_loading(spark, lake))
    rejected = spark.read.parquet(warehouse.path_of(jobs.REJECTED_ORDERS_TABLE))
    stale = rejected.filter(F.col("reasons") == jobs.STALE_COPY_REASON).select(
        "order_id", "reasons"
    )
    resolved = facts.join_facts_to_dimensions(warehouse.snapshot()).join(
        stale.distinct(), "order_id", "left"
    )
    return resolved.select(
        *_RESOLVED_FACT_COLUMNS, F.isnotnull("reasons").alias("had_stale_copy")
    )


def warehouse_purge_replaced(
    spark: SparkSession, data_dir: str, grace_period: timedelta = timedelta(0)
) -> DataFrame:
    """Count each table's rows before and after a rebuild, and in the files left after a purge."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    data_marts = marts.Marts(warehouse)
    source_tables = read_star(spark, data_dir).tables()
    writes = {
        name: partial(warehouse.tables[name].overwrite, source_tables[name])
        for name in source_tables
    }
    rows_before = run_concurrently(spark, writes)
    data_marts.build()
    jobs.rebuild(warehouse, _read_curated_layer(spark, data_dir), single_drop=True)
    data_marts.build()
    warehouse.purge(grace_period)
    data_marts.purge(grace_period)

    def count_rows(name: str) -> DataFrame:
        table = warehouse.tables[name]
        physical_rows = read_parquet(
            spark, table.schema, table.folder.path, recursiveFileLookup="true"
        )
        return (
            table.read()
            .agg(F.count("*").alias("rows_after"))
            .select(
                F.lit(name).alias("table_name"),
                F.lit(rows_before[name]).cast("bigint").alias("rows_before"),
                "rows_after",
                physical_rows.agg(F.count("*")).scalar().alias("rows_in_files"),
            )
        )

    return union_all(map(count_rows, source_tables))


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the curated layer and return every fact with its load action."""
    return _load_and_read_facts(
        create_sandbox_warehouse(spark, data_dir), _read_curated_layer(spark, data_dir)
    )


def fact_upsert_two_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, upsert the next raw drop and return every fact with its load action."""
    warehouse = _rebuild_warehouse(
        data_dir, materialize_curated_orders(spark, data_dir)
    )
    next_drop = materialize_curated_orders(spark, data_dir, "raw_orders_next")
    return _load_and_read_facts(warehouse, next_drop, detect_unchanged=True)


def warehouse_orders_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated orders that a load rejects, with the constraints each one violates."""
    return intake.get_rejected_orders(build_curated_orders(spark, data_dir)).select(
        "order_id",
        "order_date",
        "restaurant_id",
        "driver_id",
        "city",
        "vehicle_type",
        "reasons",
    )


def dim_restaurant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant dimension after inserting missing restaurants."""
    return _upsert_dimension(spark, data_dir, RESTAURANT)


def dim_driver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver dimension after a load. Existing drivers keep their original attributes."""
    return _upsert_dimension(spark, data_dir, DRIVER)


def dim_zone_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone dimension after inserting missing cities."""
    return _upsert_dimension(spark, data_dir, ZONE)


def dim_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after inserting missing (date, hour) pairs."""
    return _upsert_dimension(spark, data_dir, DATE)


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the contiguous, deterministic surrogate keys for each dimension's new members."""
    orders = intake.get_loadable_orders(materialize_curated_orders(spark, data_dir))
    new_members = dimensions.build_new_members(read_star(spark, data_dir), orders)
    return union_all(
        members.rows.select(
            "dimension",
            "natural_key",
            F.col(members.dimension.key).alias("surrogate_key"),
        )
        for members in new_members
    )


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each loadable order's surrogate keys in the stored dimensions and count misses."""
    return facts.lookup_surrogate_keys(
        _get_loadable_orders(spark, data_dir), read_star(spark, data_dir)
    )


def load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts from the raw layer through cleansing to the warehouse."""
    return intake.count_rows_by_stage(read_table(spark, data_dir, "raw_orders"))


def driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dated version per change to a driver's age, rating or vehicle."""
    return build_driver_versions(build_curated_orders(spark, data_dir))


def driver_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers whose latest order differs from the stored age, rating or vehicle models use."""
    dim_driver = read_table(spark, data_dir, "dim_driver")
    return find_outdated_drivers(dim_driver, _get_loadable_orders(spark, data_dir))


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each declared constraint in the incoming orders and stored tables."""
    return checks.count_constraint_violations(
        build_curated_orders(spark, data_dir), read_star(spark, data_dir)
    )


def fact_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table of facts that fail a data test."""
    return jobs.audit_failing_facts(create_sandbox_warehouse(spark, data_dir))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view over the stored facts, which feeds the marts and data tests."""
    return marts.build_staging_orders(read_star(spark, data_dir))


def mart_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and late orders, mean delivery time and mean distance by city and hour."""
    star = read_star(spark, data_dir)
    return marts.delivery_summary(marts.build_staging_orders(star), star)


def mart_distance_vs_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and marts; return each order's distance, delivery time and late flag."""
    data_marts = marts.Marts(
        _rebuild_warehouse(data_dir, materialize_curated_orders(spark, data_dir))
    )
    data_marts.build()
    return data_marts.distance_vs_time()


def marts_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view and marts, then run the ten data tests and return their results."""
    data_marts = marts.Marts(create_sandbox_warehouse(spark, data_dir))
    data_marts.build()
    return data_marts.test().results


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary mart, incrementally refreshed from the facts that a load changed."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    data_marts = marts.Marts(warehouse)
    data_marts.refresh_summary()
    jobs.load(warehouse, materialize_curated_orders(spark, data_dir), single_drop=True)
    data_marts.refresh_summary()
    return data_marts.delivery_summary()


def _get_loadable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.get_loadable_orders(build_curated_orders(spark, data_dir))


def _read_curated_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_curated(spark, create_curated_lake(spark, data_dir))


def _rebuild_warehouse(data_dir: str, curated: DataFrame) -> Warehouse:
    warehouse = create_sandbox_warehouse(curated.sparkSession, data_dir)
    jobs.rebuild(warehouse, curated, single_drop=True)
    return warehouse


def _upsert_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir)
    table = warehouse.tables[dimension.table]
    version_before = table.version.number
    dimensions.insert_missing_members(
        warehouse, _get_loadable_orders(spark, data_dir), [dimension]
    )
    return table.read_marked("is_new", since=version_before)


def _load_and_read_facts(
    warehouse: Warehouse, curated: DataFrame, detect_unchanged: bool = False
) -> DataFrame:
    facts_before = warehouse.facts.read()
    version_before = warehouse.facts.version.number
    jobs.load(warehouse, curated, single_drop=True)
    facts_after = warehouse.facts.read_marked("loaded", since=version_before)
    facts_with_action = facts.with_load_action(
        facts_after, facts_before, detect_unchanged
    )
    resolved = facts.join_facts_to_dimensions(
        replace(warehouse.snapshot(), fact_order=facts_with_action)
    )
    return resolved.select(
        "order_id", "action", *facts.NATURAL_KEYS, *schemas.FACT_MEASURES.names
    )
