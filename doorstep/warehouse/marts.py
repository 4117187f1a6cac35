"""The staging view and the two marts: their definitions, publication and incremental refresh."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.functions.numbers import nan_to_null, total
from doorstep.operators.joins import join_null_safe, union_all
from doorstep.session import run_concurrently
from doorstep.sources.scratch import materialize
from doorstep.sources.versioned import GRACE_PERIOD, VersionedTable
from doorstep.warehouse.checks import run_data_tests
from doorstep.warehouse.star import StarSchema, Warehouse

log = logging.getLogger(__name__)

STAGING_VIEW = "stg_orders"
SUMMARY_MART = "mart_delivery_summary"
DETAIL_MART = "mart_distance_vs_time"

_GROUP_KEYS = ["city", "hour"]

# The summary mart is stored as sums and counts, which unlike means can be added and subtracted.
_TOTALS = schemas.schema(
    fact_rows=schemas.LONG,
    total_orders=schemas.LONG,
    late_orders=schemas.LONG,
    timed_rows=schemas.LONG,
    minutes=schemas.DOUBLE,
    measured_rows=schemas.LONG,
    kilometres=schemas.DOUBLE,
)
_STORED_SUMMARY_SCHEMA = schemas.schema(
    schemas.schema(city=schemas.TEXT, hour=schemas.INT), _TOTALS
)
_DISTANCE_VS_TIME_SCHEMA = schemas.schema(
    distance_km=schemas.DOUBLE,
    delivery_time_min=schemas.DOUBLE,
    is_late=schemas.BOOLEAN,
)
_TEST_RESULT_SCHEMA = schemas.schema(
    test_name=schemas.TEXT,
    column_name=schemas.TEXT,
    failures=schemas.LONG,
    passed=schemas.BOOLEAN,
)

# Subtracting a larger value from a floating-point sum would not restore the sum's precision.
_MAX_SUBTRACTABLE = 1e6


def build_staging_orders(star: StarSchema) -> DataFrame:
    """Select the fact columns that marts and data tests may rely on."""
    return star.fact_order.select(schemas.FACT_ORDER.names)


def distance_vs_time(staging: DataFrame) -> DataFrame:
    """Return one row per fact for plotting delivery time against distance."""
    return staging.select(_DISTANCE_VS_TIME_SCHEMA.names)


def delivery_summary(staging: DataFrame, star: StarSchema) -> DataFrame:
    """Aggregate total and late orders, mean delivery time and mean distance by city and hour."""
    return _totals_to_means(_aggregate_totals(staging, star))


@dataclass(frozen=True)
class DataTestRun:
    """The results of the data tests, and the names of those that failed."""

    results: DataFrame
    failed: list[str]


class Marts:
    """The published marts of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        def open_table(name: str, *table_args) -> VersionedTable:
            return VersionedTable(warehouse.spark, warehouse.path_of(name), *table_args)

        self._warehouse = warehouse
        self._summary = open_table(SUMMARY_MART, _STORED_SUMMARY_SCHEMA, _GROUP_KEYS)
        self._points = open_table(DETAIL_MART, _DISTANCE_VS_TIME_SCHEMA)
        self._test_results = open_table("data_test_results", _TEST_RESULT_SCHEMA)

    def delivery_summary(self) -> DataFrame:
        return _totals_to_means(self._summary.read())

    def distance_vs_time(self) -> DataFrame:
        return self._points.read()

    def tables(self) -> dict[str, DataFrame]:
        return {
            SUMMARY_MART: self.delivery_summary(),
            DETAIL_MART: self.distance_vs_time(),
        }

    def stored_tables(self) -> list[VersionedTable]:
        return [self._summary, self._points, self._test_results]

    def purge(self, grace_period: timedelta = GRACE_PERIOD) -> None:
        """Remove the files that this run wrote and replaced at least ``grace_period`` ago."""
        for table in self.stored_tables():
            table.purge(grace_period)

    def build(self) -> None:
        """Write both marts, and register them and ``stg_orders`` as temporary views."""
        version = self._warehouse.facts.version
        star = self._warehouse.snapshot(version)
        staging = build_staging_orders(star)
        staging.createOrReplaceTempView(STAGING_VIEW)
        totals = _aggregate_totals(staging, star)
        points = distance_vs_time(staging)
        row_counts = run_concurrently(
            self._warehouse.spark,
            {
                "summary": lambda: self._summary.overwrite(
                    totals, fact_files=list(version.files)
                ),
                "points": lambda: self._points.overwrite(points),
            },
        )
        for name, mart in self.tables().items():
            mart.createOrReplaceTempView(name)
        log.info("published marts: %s", row_counts)

    def test(self) -> DataTestRun:
        """Run all data tests and store the results with the run's pass/fail status."""
        star = self._warehouse.snapshot()
        results = materialize(run_data_tests(build_staging_orders(star), star), "tests")
        failures = results.filter("NOT passed").collect()
        failed = sorted(f"{test.test_name}({test.column_name})" for test in failures)
        self._test_results.overwrite(results, status="failed" if failed else "passed")
        if failed:
            log.warning("data tests failed: %s", ", ".join(failed))
        return DataTestRun(self._test_results.read(), failed)

    def refresh_summary(self) -> None:
        """Incrementally refresh the summary from the fact files changed since it was last written.

        Totals from replaced files are subtracted and those from new files added. This is a no-op
        if nothing changed, and a full refresh on the first run or if a replaced file was purged.
        """
        facts = self._warehouse.facts
        version = self._warehouse.facts.version
        processed_files = self._summary.version.notes.get("fact_files", [])
        added = version.files.keys() - processed_files
        replaced = processed_files - version.files.keys()
        if not (added or replaced):
            return
        star = self._warehouse.snapshot(version)
        if processed_files and all(map(facts.folder.exists, replaced)):
            totals = self._updated_totals(star, facts.scan(added), facts.scan(replaced))
        else:
            totals = _aggregate_totals(star.fact_order, star)
        self._summary.overwrite(totals, fact_files=list(version.files))

    def _updated_totals(
        self, star: StarSchema, added: DataFrame, replaced: DataFrame
    ) -> DataFrame:
        """Apply deltas, recomputing only groups that lose a value too large to subtract precisely."""
        negated_totals = _aggregate_totals(replaced, star).withColumns(
            {name: -F.col(name) for name in _TOTALS.names}
        )
        totals = _merge_totals(
            union_all(
                [self._summary.read(), negated_totals, _aggregate_totals(added, star)]
            )
        )
        outliers = replaced.filter(_too_large_to_subtract())
        if not outliers.isEmpty():
            groups = star.with_zone_and_date(outliers).select(_GROUP_KEYS).distinct()
            recomputed = join_null_safe(
                _aggregate_totals(star.fact_order, star),
                groups,
                _GROUP_KEYS,
                "left_semi",
            )
            totals = join_null_safe(
                totals, groups, _GROUP_KEYS, "left_anti"
            ).unionByName(recomputed)
        return totals.filter(F.col("fact_rows") > 0)


def _too_large_to_subtract() -> Column:
    magnitudes = [
        F.abs(nan_to_null(name)) for name in ("delivery_time_min", "distance_km")
    ]
    return F.greatest(*magnitudes) > _MAX_SUBTRACTABLE


def _aggregate_totals(facts: DataFrame, star: StarSchema) -> DataFrame:
    """Compute sums and counts per city and hour, pre-aggregating before the dimension joins."""
    minutes = nan_to_null("delivery_time_min")
    kilometres = nan_to_null("distance_km")
    partial_totals = facts.groupBy("zone_key", "date_key").agg(
        F.count("*").alias("fact_rows"),
        F.count("order_id").alias("total_orders"),
        F.count_if("is_late").alias("late_orders"),
        F.count(minutes).alias("timed_rows"),
        total(minutes).alias("minutes"),
        F.count(kilometres).alias("measured_rows"),
        total(kilometres).alias("kilometres"),
    )
    return _merge_totals(star.with_zone_and_date(partial_totals))


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(_GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in _TOTALS.names]
    )


def _totals_to_means(totals: DataFrame) -> DataFrame:
    return totals.select(
        *_GROUP_KEYS,
        "total_orders",
        F.try_divide("minutes", "timed_rows").alias("avg_delivery_time"),
        F.try_divide("kilometres", "measured_rows").alias("avg_distance_km"),
        "late_orders",
    )
