"""Integrity checks. Parquet doesn't enforce constraints, so violations are counted instead."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.numbers import total
from doorstep.functions.structs import aggregate_to_rows
from doorstep.operators.joins import (
    join_null_safe,
    find_rows_with_duplicate_keys,
    union_all,
)
from doorstep.rules import MAX_TEXT_LENGTH, MAX_WEEKDAY_LENGTH
from doorstep.sources.scratch import materialize
from doorstep.warehouse.facts import SURROGATE_KEYS
from doorstep.warehouse.intake import violation_conditions
from doorstep.warehouse.star import DIMENSIONS, StarSchema

_KEY_VALUE = ["column_name", "key"]

# Table name -> (unique key columns, text column, maximum length of that column).
_TABLE_CONSTRAINTS = {
    "fact_order": (["order_id"], "order_id", MAX_TEXT_LENGTH),
    "dim_restaurant": (["restaurant_id"], "restaurant_id", MAX_TEXT_LENGTH),
    "dim_driver": (["driver_id"], "driver_id", MAX_TEXT_LENGTH),
    "dim_zone": (["city"], "city", MAX_TEXT_LENGTH),
    "dim_date": (["order_date", "hour"], "day_of_week", MAX_WEEKDAY_LENGTH),
}


def run_data_tests(staging: DataFrame, star: StarSchema) -> DataFrame:
    """Run the ten data tests on the staged facts and return each test's failure count.

    The order ID must be unique and non-null; each of the four foreign keys must be non-null and
    exist in its dimension. Each column is scanned once and counted per value before the join.
    """
    id_results = _count_failures(
        staging.groupBy("order_id").count(),
        {
            ("unique", "order_id"): F.count_if(
                F.isnotnull("order_id") & (F.col("count") > 1)
            ),
            ("not_null", "order_id"): _count_rows_where(F.isnull("order_id")),
        },
    )
    key_results = _count_failures(
        _find_invalid_keys(staging, star),
        {
            (test, key): _count_rows_where(
                (F.col("test_name") == test) & (F.col("column_name") == key)
            )
            for key in SURROGATE_KEYS
            for test in ("not_null", "relationships")
        },
    )
    results = id_results.union(key_results).withColumnRenamed("check_name", "test_name")
    return results.withColumn("passed", F.col("failures") == 0)


def find_failing_rows(staging: DataFrame, star: StarSchema) -> DataFrame:
    """Return one row per fact and failed :func:`run_data_tests` test, with any orphaned key.

    The facts are joined to the invalid keys, which are usually few, instead of to the dimensions.
    """
    invalid_keys = materialize(_find_invalid_keys(staging, star), "faulty-keys")
    fact_keys = staging.unpivot("order_id", SURROGATE_KEYS, *_KEY_VALUE)
    key_failures = join_null_safe(fact_keys, invalid_keys, _KEY_VALUE, "inner")

    ids = staging.select("order_id", F.lit("order_id").alias("column_name"))
    null_ids = ids.filter("order_id IS NULL").withColumn("test_name", F.lit("not_null"))
    duplicate_ids = find_rows_with_duplicate_keys(ids, "order_id").withColumn(
        "test_name", F.lit("unique")
    )
    failures = union_all([key_failures, null_ids, duplicate_ids])
    return failures.select(
        "order_id", "test_name", "column_name", F.col("key").alias("bad_key")
    )


def count_constraint_violations(
    curated_orders: DataFrame, star: StarSchema
) -> DataFrame:
    """Count violations of the star schema's constraints in incoming orders and stored tables."""
    violation_counts = {
        check: F.count_if(condition)
        for check, condition in violation_conditions().items()
    }
    results = {"curated": _count_failures(curated_orders, violation_counts)}
    for name, constraints in _TABLE_CONSTRAINTS.items():
        results[name] = _check_table_constraints(getattr(star, name), *constraints)
    return union_all(
        result.select(
            F.lit(name).alias("table_name"), "column_name", "check_name", "failures"
        )
        for name, result in results.items()
    )


def _check_table_constraints(
    df: DataFrame, unique_columns: Sequence[str], text_column: str, max_length: int
) -> DataFrame:
    key_counts = df.groupBy(*unique_columns).agg(
        F.count("*").alias("count"),
        F.count_if(F.length(text_column) > max_length).alias("too_long"),
    )
    is_duplicate = F.col("count") > 1
    for name in unique_columns:
        is_duplicate &= F.isnotnull(name)
    checks = {
        ("unique", ",".join(unique_columns)): F.count_if(is_duplicate),
        ("max_length", text_column): total("too_long"),
    }
    return _count_failures(key_counts, checks)


def _find_invalid_keys(staging: DataFrame, star: StarSchema) -> DataFrame:
    """Return each null or orphaned foreign key value, with its fact ``count`` and failed test.

    The four key columns are unpivoted so that they share one shuffle and one join.
    """
    fact_keys = (
        staging.unpivot([], SURROGATE_KEYS, *_KEY_VALUE).groupBy(_KEY_VALUE).count()
    )
    dimension_keys = union_all(
        star.members(dim).unpivot([], dim.key, *_KEY_VALUE) for dim in DIMENSIONS
    )
    test_name = F.when(F.isnull("key"), "not_null").otherwise("relationships")
    return fact_keys.join(dimension_keys, _KEY_VALUE, "left_anti").withColumn(
        "test_name", test_name
    )


def _count_rows_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("count")))


def _count_failures(
    df: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(check_name).alias("check_name"),
            F.lit(column_name).alias("column_name"),
            failure_count.alias("failures"),
        )
        for (check_name, column_name), failure_count in checks.items()
    ]
    return aggregate_to_rows(df, result_structs)
