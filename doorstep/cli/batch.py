"""Commands for the lake, the warehouse and their reports."""

import os
from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from doorstep.catalog import QUERIES
from doorstep.cli.options import (
    LAKE_OPTION,
    SAVE_TO_OPTION,
    WAREHOUSE_OPTION,
    CommandGroup,
    flag,
    option,
    save_or_show,
)
from doorstep.lake import jobs as lake_jobs
from doorstep.plans.daily import DailyRun
from doorstep.reports import dashboard as reports
from doorstep.sources.database import Database
from doorstep.sources.layers import LakePaths
from doorstep.warehouse import jobs as warehouse_jobs
from doorstep.warehouse import sharing
from doorstep.warehouse.marts import Marts
from doorstep.warehouse.star import Warehouse

commands = CommandGroup()

_EXPORT_OPTIONS = (
    option("--export", "the source system's CSV files", required=True),
    option(
        "--dispatch-log",
        "Parquet with each order's city, times and price",
        required=True,
    ),
)
# Environment variables holding the database credentials, keyed by JDBC property.
_CREDENTIAL_ENV_VARS = {"user": "DOORSTEP_DB_USER", "password": "DOORSTEP_DB_PASSWORD"}
_DATABASE_OPTION = option(
    "--database",
    f"a JDBC URL; the login is in {' and '.join(_CREDENTIAL_ENV_VARS.values())}",
    required=True,
)


@commands.taking(
    *_EXPORT_OPTIONS,
    LAKE_OPTION,
    WAREHOUSE_OPTION,
    option(
        "--run-id", "give a failed run's id to resume it (default: today's UTC date)"
    ),
)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, lake job, star rebuild, marts and data tests in order."""
    run_id = args.run_id or datetime.now(UTC).date().isoformat()
    export = lake_jobs.SourceExport(args.export, args.dispatch_log)
    DailyRun(
        run_id, export, LakePaths(args.lake), Warehouse(spark, args.warehouse)
    ).run()


@commands.taking(
    *_EXPORT_OPTIONS, LAKE_OPTION, flag("--strict", "fail on a file that lacks columns")
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate and parse the source CSV files and write the raw layer."""
    export = lake_jobs.SourceExport(args.export, args.dispatch_log)
    lake_jobs.run_ingest(spark, export, LakePaths(args.lake), args.strict)


@commands.taking(
    LAKE_OPTION,
    option(
        "--csv-drop", "read raw orders from these CSV files instead of the raw layer"
    ),
    flag("--multi-line", "allow line breaks in the drop's quoted cells"),
    flag(
        "--strict", "also reject orders with times out of sequence or trips over 500 km"
    ),
    flag("--repair-signs", "repair flipped restaurant coordinates"),
    flag(
        "--merge", "keep stored orders of the touched partitions that don't come again"
    ),
    flag("--quarantine", "also store the rejected rows"),
)
def curate(spark: SparkSession, args: Namespace) -> None:
    """Write the cleansed and curated layers."""
    lake = LakePaths(args.lake)
    source = lake_jobs.RawBatch(lake.raw)
    if args.csv_drop:
        source = lake_jobs.RawBatch(args.csv_drop, "csv", args.multi_line)
    lake_jobs.run_lake(
        spark,
        source,
        lake,
        strict=args.strict,
        repair_signs=args.repair_signs,
        merge=args.merge,
    )
    if args.quarantine:
        lake_jobs.run_quarantine(source.read(spark), lake, args.strict)


@commands.taking(
    LAKE_OPTION,
    WAREHOUSE_OPTION,
    flag("--rebuild", "drop and recreate the star first"),
    option(
        "--dates",
        "load only the partitions of these days, both included",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
    ),
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load the curated layer into the star schema."""
    curated = lake_jobs.read_for_loading(spark, LakePaths(args.lake), args.dates)
    job = warehouse_jobs.rebuild if args.rebuild else warehouse_jobs.load
    job(Warehouse(spark, args.warehouse), curated)


@commands.taking(WAREHOUSE_OPTION)
def marts(spark: SparkSession, args: Namespace) -> int:
    """Publish the marts and run the data tests. Exits with 1 if a test fails."""
    warehouse = Warehouse(spark, args.warehouse)
    data_marts = Marts(warehouse)
    data_marts.build()
    tests = data_marts.test()
    save_or_show(tests.results)
    if tests.failed:
        warehouse_jobs.audit_failing_facts(warehouse)
    return 1 if tests.failed else 0


@commands.taking(WAREHOUSE_OPTION)
def refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the summary mart from the facts changed since its last write."""
    Marts(Warehouse(spark, args.warehouse)).refresh_summary()


@commands.taking(WAREHOUSE_OPTION)
def compact_facts(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the fact table sorted by key, so that later loads touch fewer files."""
    facts = Warehouse(spark, args.warehouse).facts
    facts.overwrite(facts.read().sort(facts.key))


@commands.taking(WAREHOUSE_OPTION)
def unused_files(spark: SparkSession, args: Namespace) -> None:
    """List the star schema and mart files superseded by loads and rebuilds."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = [*warehouse.tables.values(), warehouse.provisional_drivers]
    for table in tables + Marts(warehouse).stored_tables():
        for path in table.unused_files():
            print(path)


@commands.taking(WAREHOUSE_OPTION)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the three dashboard reports."""
    star = Warehouse(spark, args.warehouse).snapshot()
    save_or_show(reports.orders_by_hour_and_city(star))
    save_or_show(reports.delivery_time_by_day_and_city(star))
    save_or_show(reports.top_restaurants_by_late_orders(star))


@commands.taking(
    option("statement", "a Spark SQL query"), WAREHOUSE_OPTION, SAVE_TO_OPTION
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Query the star schema, the staging view and the marts by table name."""
    sharing.create_views(Warehouse(spark, args.warehouse))
    save_or_show(spark.sql(args.statement), args.save_to)


@commands.taking(WAREHOUSE_OPTION, _DATABASE_OPTION)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the star schema and the marts to a SQL database, overwriting existing copies."""
    sharing.publish(Warehouse(spark, args.warehouse), _database_from_args(args))


@commands.taking(WAREHOUSE_OPTION, _DATABASE_OPTION)
def import_star(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse's star schema with one from a SQL database, preserving its keys."""
    sharing.import_star(Warehouse(spark, args.warehouse), _database_from_args(args))


@commands.taking(
    option("name", ", ".join(QUERIES), choices=list(QUERIES), metavar="NAME"),
    option("--data", "a folder with the input tables as NAME.parquet", required=True),
    SAVE_TO_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    save_or_show(QUERIES[args.name](spark, args.data), args.save_to)


def _database_from_args(args: Namespace) -> Database:
    credentials = {
        prop: os.environ[var]
        for prop, var in _CREDENTIAL_ENV_VARS.items()
        if var in os.environ
    }
    return Database(args.database, credentials)
