"""Lake queries over a data directory. Queries that write use a scratch lake and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.lake import audits, jobs
from doorstep.lake.casting import count_cast_failures, cast_orders
from doorstep.lake.cleansing import cleanse
from doorstep.lake.export import inspect_headers
from doorstep.lake.sandbox import (
    get_archived_export,
    create_curated_lake,
    materialize_curated_orders,
    build_curated_orders,
    create_scratch_lake,
)
from doorstep.operators.joins import join_null_safe
from doorstep.sources.datasets import read_table, table_path
from doorstep.sources.layers import (
    PARTITION_COLUMNS,
    LakePaths,
    merge_partitions,
    read_partitions,
)
from doorstep.sources.parquet import read_parquet
from doorstep.warehouse.intake import prepare_for_load


def source_csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ingest would accept each source file, and any missing required columns."""
    headers = inspect_headers(read_table(spark, data_dir, "source_csv_lines"))
    return headers.drop("header_line_no", "positions")


def source_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted source files into typed orders with file name and line number."""
    return jobs.read_export(read_table(spark, data_dir, "source_csv_lines"))


def ingest_csv_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files and dispatch log, and return the resulting raw layer."""
    lake = create_scratch_lake(spark)
    jobs.run_ingest(spark, get_archived_export(data_dir), lake)
    return read_parquet(
        spark, schemas.schema(schemas.RAW_ORDER, schemas.EXPORTED_ORDER), lake.raw
    )


def dispatch_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders missing from the export or the dispatch log, or dispatched more than once."""
    exported = source_csv_parse(spark, data_dir)
    return audits.find_dispatch_mismatches(
        exported, read_table(spark, data_dir, "dispatch_log")
    )


def typed_text_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the string-typed batch to the raw layer's schema. Unparseable values become null."""
    return cast_orders(read_table(spark, data_dir, "raw_orders_text"))


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the string-typed batch's values that would silently cast to null, per column."""
    return count_cast_failures(read_table(spark, data_dir, "raw_orders_text"))


def cleansed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated raw orders before enrichment."""
    return cleanse(read_table(spark, data_dir, "raw_orders"))


def lake_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated layer: one valid row per order, with distance, durations and late flag."""
    return jobs.read_curated(spark, _run_job_in_scratch_lake(spark, data_dir))


def cleanse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every raw row that cleansing drops, with its rejection reasons."""
    return jobs.run_quarantine(
        read_table(spark, data_dir, "raw_orders"), create_scratch_lake(spark)
    )


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order ids in the raw layer and whether their rows conflict."""
    return audits.find_duplicate_orders(read_table(spark, data_dir, "raw_orders"))


def implausible_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that pass cleansing despite out-of-order timestamps or implausible distances."""
    return audits.find_implausible_orders(build_curated_orders(spark, data_dir))


def restaurant_geo_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit coordinate-derived ids for collisions and mismatches with the stored restaurant id."""
    return audits.summarize_geo_key_usage(read_table(spark, data_dir, "raw_orders"))


def curated_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that loading the next raw batch would lose or duplicate across partitions."""
    return audits.find_overwrite_conflicts(
        build_curated_orders(spark, data_dir),
        build_curated_orders(spark, data_dir, "raw_orders_next"),
    )


def curated_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated layer after the next raw batch, with each row's load number (1 or 2)."""
    lake = _run_job_in_scratch_lake(spark, data_dir)
    jobs.run_lake(spark, jobs.RawBatch(table_path(data_dir, "raw_orders_next")), lake)
    overwritten_partitions = (
        jobs.read_cleansed(spark, lake).select(*PARTITION_COLUMNS).distinct()
    )
    orders = join_null_safe(
        jobs.read_curated(spark, lake),
        overwritten_partitions.withColumn("load_no", F.lit(2)),
        PARTITION_COLUMNS,
        "left",
    )
    return orders.select(
        "order_id",
        F.coalesce("load_no", F.lit(1)).alias("load_no"),
        *PARTITION_COLUMNS,
        "restaurant_id",
        "driver_id",
        *schemas.FACT_MEASURES.names,
    )


def curated_partition_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated layer after upserting the next raw batch. No orders are lost."""
    lake = create_curated_lake(spark, data_dir)
    merge_partitions(
        materialize_curated_orders(spark, data_dir, "raw_orders_next"), lake.curated
    )
    return jobs.read_curated(spark, lake)


def curated_week_scan(
    spark: SparkSession,
    data_dir: str,
    city: str = "Port Velmora",
    week: tuple[date, date] = (date(2025, 3, 9), date(2025, 3, 15)),
) -> DataFrame:
    """Return load-ready curated orders for one city and week, pruning all other partitions."""
    orders = prepare_for_load(
        jobs.read_curated(spark, create_curated_lake(spark, data_dir), city, week)
    )
    return orders.select(
        "order_id",
        *PARTITION_COLUMNS,
        "hour",
        "day_of_week",
        "restaurant_id",
        "driver_id",
        *schemas.FACT_MEASURES.names,
    )


def coordinate_sign_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return implausibly long curated trips with their distance before and after sign repair."""
    lake = _run_job_in_scratch_lake(spark, data_dir, repair_signs=True)
    flagged_orders = read_partitions(
        spark, jobs.REPAIRED_ORDER_SCHEMA, lake.curated
    ).filter("repair IS NOT NULL")
    return flagged_orders.select(
        "order_id",
        "repair",
        "restaurant_id",
        "restaurant_lat",
        "restaurant_lon",
        "old_distance_km",
        "distance_km",
    )


def _run_job_in_scratch_lake(
    spark: SparkSession, data_dir: str, repair_signs: bool = False
) -> LakePaths:
    lake = create_scratch_lake(spark)
    raw_batch = jobs.RawBatch(table_path(data_dir, "raw_orders"))
    jobs.run_lake(spark, raw_batch, lake, repair_signs=repair_signs)
    return lake
