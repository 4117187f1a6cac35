"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.catalog import QUERIES
from doorstep.lake.sandbox import build_curated_orders
from doorstep.operators.joins import join_skewed_lookup
from doorstep.operators.ranking import all_but_first_per_group
from doorstep.sources.scratch import materialize
from doorstep.warehouse.facts import with_surrogate_keys
from doorstep.warehouse.intake import get_loadable_orders
from doorstep.warehouse.star import read_star

# These queries don't materialize intermediate results, so a single plan covers all their work.
SINGLE_PLAN_QUERIES = [
    "cleansed_orders",
    "duplicate_order_audit",
    "curated_overwrite_audit",
    "fact_key_lookup",
    "mart_delivery_summary",
    "report_top_late_rate",
    "kitchen_peak_load",
    "lifecycle_stage_durations",
    "stream_batch_reconcile",
    "eta_baseline_metrics",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_scale(spark):
    """Return a session that simulates large tables: no auto-broadcast and low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB"
    )
    return session


def make_skewed_df(spark) -> DataFrame:
    key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1)
    return spark.range(100_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plans_have_no_broadcasts_cartesian_products_or_python_udfs(
    large_scale, small_data, plan_of, name
):
    plan = plan_of(QUERIES[name](large_scale, small_data))
    assert re.findall("Broadcast|Cartesian|EvalPython|InPandas|InArrow", plan) == []


def test_cleansing_pushes_down_filters_and_applies_group_limit_before_single_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["cleansed_orders"](spark, small_data))
    assert re.search(r"PushedFilters: .*IsNotNull\(order_id\)", plan)
    operators = re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_top_n_report_prunes_fact_columns_and_avoids_global_sort(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["report_top_late_restaurants"](spark, small_data))
    assert "ReadSchema: struct<restaurant_key:bigint,is_late:boolean>" in plan
    assert "TakeOrderedAndProject" in plan


def test_valid_messages_are_parsed_once(spark, small_data, plan_of):
    plan = plan_of(QUERIES["topic_arrival_lag"](spark, small_data))
    fallback_parses = re.findall(
        r"isnull\(faulty_json#\d+\) OR isnull\(from_json", plan
    )
    assert (plan.count("from_json"), len(fallback_parses)) == (2, 1)


def test_lookup_join_splits_skewed_partition(large_scale, plan_of):
    skewed_df = make_skewed_df(large_scale)
    joined_df = join_skewed_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_surrogate_key_lookup_splits_skewed_restaurant_partition(
    large_scale, small_data, plan_of
):
    star = read_star(large_scale, small_data)
    orders_df = get_loadable_orders(build_curated_orders(large_scale, small_data))
    replicated_df = orders_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(100)))
    ).repartition(16)
    restaurant_id = F.when(F.col("copy") > 10, "busy").otherwise(F.col("restaurant_id"))
    skewed_df = materialize(
        replicated_df.withColumn("restaurant_id", restaurant_id), "skewed"
    )
    keyed_df = with_surrogate_keys(skewed_df, star)
    assert keyed_df.toArrow().num_rows == skewed_df.count()
    skew_joins = re.findall(r"\(skew=true\).*\nLeft keys.*", plan_of(keyed_df))
    assert any("restaurant_id" in join for join in skew_joins)


def test_hot_key_duplicates_stay_distributed_across_partitions(large_scale):
    duplicates_df = all_but_first_per_group(
        make_skewed_df(large_scale), ["key"], ["id"]
    )
    partition_sizes = [
        row["count"]
        for row in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 89_999 and max(partition_sizes) < 45_000
