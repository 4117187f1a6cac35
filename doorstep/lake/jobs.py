"""Lake batch jobs. Each takes directory paths, is idempotent, and reports its row counts."""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.lake.casting import OPTIONAL_COLUMNS, cast_orders
from doorstep.lake.cleansing import cleanse, enrich, get_rejected_rows
from doorstep.lake.export import inspect_headers, parse_export, to_raw_orders
from doorstep.lake.repair import repair_flipped_signs
from doorstep.sources.csv_files import MissingColumnsError, read_columns, read_lines
from doorstep.sources.layers import (
    LakePaths,
    merge_partitions,
    overwrite_partitions,
    read_partitions,
    schema_with_written_at,
    write_layer,
)
from doorstep.sources.parquet import read_parquet

log = logging.getLogger(__name__)

FileFormat = Literal["csv", "parquet"]

# The curated schema plus the audit columns written when sign repair is enabled.
REPAIRED_ORDER_SCHEMA = schemas.schema(
    schemas.CURATED_ORDER, repair=schemas.TEXT, old_distance_km=schemas.DOUBLE
)


@dataclass(frozen=True)
class SourceExport:
    """The source system's CSV files (or their lines archived as Parquet) and its dispatch log."""

    path: str
    dispatch_log_path: str
    file_format: FileFormat = "csv"

    def lines(self, spark: SparkSession) -> DataFrame:
        if self.file_format == "csv":
            return read_lines(spark, self.path)
        return read_parquet(spark, schemas.EXPORT_LINE, self.path)

    def dispatch_log(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, schemas.DISPATCH, self.dispatch_log_path)


@dataclass(frozen=True)
class RawBatch:
    """A batch of raw orders to curate, from a raw layer or CSV files with the same columns."""

    path: str
    file_format: FileFormat = "parquet"
    # Allows line breaks in quoted CSV fields, but limits parallelism to one task per file.
    multi_line: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        if self.file_format == "parquet":
            return read_parquet(spark, schemas.RAW_ORDER, self.path)
        columns = schemas.RAW_ORDER.names
        return cast_orders(
            read_columns(spark, self.path, columns, OPTIONAL_COLUMNS, self.multi_line)
        )


@dataclass(frozen=True)
class LakeCounts:
    raw_rows: int
    cleansed_rows: int
    curated_rows: int


def read_export(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse orders from the files that have all required columns.

    Any other file is skipped entirely and its missing columns are logged. With ``strict``, it
    raises ``MissingColumnsError`` instead.
    """
    headers = inspect_headers(lines)
    rejected_files = headers.filter("NOT accepted").select(
        "file_name", "missing_columns"
    )
    for file_name, missing_columns in rejected_files.toLocalIterator():
        message = f"{file_name} lacks the columns {missing_columns}"
        if strict:
            raise MissingColumnsError(message)
        log.warning("refused: %s", message)
    return parse_export(lines, headers)


def run_ingest(
    spark: SparkSession, export: SourceExport, lake: LakePaths, strict: bool = False
) -> int:
    """Overwrite the raw layer with the orders from an export and return the row count."""
    orders = to_raw_orders(
        read_export(export.lines(spark), strict), export.dispatch_log(spark)
    )
    row_count = write_layer(orders, lake.raw)
    log.info("wrote %d raw rows to %s", row_count, lake.raw)
    return row_count


def run_lake(
    spark: SparkSession,
    drop: RawBatch,
    lake: LakePaths,
    *,
    strict: bool = False,
    repair_signs: bool = False,
    merge: bool = False,
) -> LakeCounts:
    """Overwrite the cleansed layer and the affected curated partitions.

    The curated layer is derived from the cleansed files, so orders are deduplicated once and
    both layers hold the same version of each.

    ``strict`` also rejects implausible orders, including those that ``repair_signs`` would fix.
    ``merge`` upserts into the affected partitions, preserving orders absent from the batch.
    """
    raw, observation = drop.read(spark), Observation()
    observed_raw = raw.observe(observation, F.count("*").alias("rows"))
    cleansed_count = write_layer(cleanse(observed_raw, strict), lake.cleansed)
    # Spark discards observed metrics when a stage is empty, so fall back to count().
    raw_count = observation.get["rows"] if cleansed_count else raw.count()
    curated = enrich(read_cleansed(spark, lake))
    if repair_signs:
        curated = repair_flipped_signs(curated)
    write_curated = merge_partitions if merge else overwrite_partitions
    counts = LakeCounts(raw_count, cleansed_count, write_curated(curated, lake.curated))
    log.info("updated %s: %s", lake.root, counts)
    return counts


def run_quarantine(raw: DataFrame, lake: LakePaths, strict: bool = False) -> DataFrame:
    """Overwrite the quarantine directory with the rows cleansing rejects and read them back."""
    rejected = get_rejected_rows(raw, strict)
    row_count = write_layer(rejected, lake.quarantine)
    log.info("quarantined %d rows in %s", row_count, lake.quarantine)
    return read_parquet(raw.sparkSession, rejected.schema, lake.quarantine)


def read_cleansed(spark: SparkSession, lake: LakePaths) -> DataFrame:
    return read_parquet(spark, schemas.CLEANSED_ORDER, lake.cleansed)


def read_curated(
    spark: SparkSession,
    lake: LakePaths,
    city: str | None = None,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Read the curated layer, optionally pruning partitions by city or date range."""
    return read_partitions(spark, schemas.CURATED_ORDER, lake.curated, city, dates)


def read_for_loading(
    spark: SparkSession, lake: LakePaths, dates: tuple[date, date] | None = None
) -> DataFrame:
    """Read the curated layer with each row's write time, so loads can detect stale copies."""
    return read_partitions(
        spark, schema_with_written_at(schemas.CURATED_ORDER), lake.curated, dates=dates
    )
