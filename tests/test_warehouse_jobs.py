from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter

from doorstep import schemas
from doorstep.events.codec import parse_valid_events
from doorstep.events.stitching import stitch_orders
from doorstep.lake.jobs import read_for_loading
from doorstep.plans.drill import SimulatedOutageError, warehouse_with_outage
from doorstep.sources.database import Database
from doorstep.sources.layers import overwrite_partitions
from doorstep.streaming.warehouse_feed import to_warehouse
from doorstep.warehouse import jobs, sharing
from doorstep.warehouse.facts import join_facts_to_dimensions, to_facts
from doorstep.warehouse.intake import get_loadable_orders
from doorstep.warehouse.marts import Marts, delivery_summary
from doorstep.warehouse.star import TABLE_NAMES, Warehouse
from tests.building import (
    curated,
    make_fact,
    make_df,
    lifecycle,
    messages,
    make_raw_order,
    make_star,
)
from tests.comparing import assert_same_table, to_sorted_tuples


@pytest.fixture
def warehouse_of(spark, tmp_path):
    def make_warehouse(*facts: dict) -> Warehouse:
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        for name, df in make_star(spark, fact_order=facts).tables().items():
            warehouse.tables[name].overwrite(df)
        return warehouse

    return make_warehouse


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: to_sorted_tuples(df) for name, df in warehouse.snapshot().tables().items()
    }


def test_failed_load_preserves_existing_facts_and_reruns_are_idempotent(
    spark, warehouse_of
):
    warehouse = warehouse_with_outage(spark, warehouse_of(make_fact("old")).root)
    orders_df = curated(spark, make_raw_order("new", driver_id="DEL2"))
    with pytest.raises(SimulatedOutageError):
        jobs.load(warehouse, orders_df)
    tables_after_failure = collect_tables(warehouse)
    assert [row[0] for row in tables_after_failure["fact_order"]] == ["old"]

    rows_written = jobs.load(warehouse, orders_df)
    tables_after_retry = collect_tables(warehouse)
    assert (rows_written["dim_driver"], rows_written["fact_order"]) == (0, 1)
    assert tables_after_retry["dim_driver"] == tables_after_failure["dim_driver"]
    jobs.load(warehouse, orders_df)
    assert collect_tables(warehouse) == tables_after_retry


def test_new_dimension_row_does_not_reuse_dangling_foreign_key(spark, warehouse_of):
    warehouse = warehouse_of(make_fact("dangling", driver_key=2))
    jobs.load(warehouse, curated(spark, make_raw_order("new", driver_id="DEL2")))
    drivers = to_sorted_tuples(
        join_facts_to_dimensions(warehouse.snapshot()),
        "order_id",
        "driver_key",
        "driver_id",
    )
    assert drivers == [("dangling", 2, None), ("new", 3, "DEL2")]


def test_stale_duplicates_and_invalid_orders_are_rejected_with_reasons(
    spark, warehouse_of
):
    warehouse = warehouse_of(make_fact("dropped by the rebuild"))
    later_date = date(2025, 4, 1)
    first_batch_df = curated(
        spark,
        make_raw_order("moved"),
        make_raw_order("same"),
        make_raw_order("x", city=None),
    )
    jobs.rebuild(
        warehouse,
        first_batch_df.union(
            curated(spark, make_raw_order("moved", order_date=later_date))
        ),
    )

    facts = to_sorted_tuples(
        join_facts_to_dimensions(warehouse.snapshot()), "order_id", "order_date"
    )
    assert facts == [("moved", later_date), ("same", date(2025, 3, 10))]
    rejected_orders = to_sorted_tuples(
        spark.read.parquet(warehouse.path_of(jobs.REJECTED_ORDERS_TABLE)),
        "order_id",
        "reasons",
    )
    assert rejected_orders == [("moved", "stale_copy"), ("x", "not_null(city)")]


def test_last_write_wins_even_if_backdated_or_invalid(spark, warehouse_of, lake):
    earlier_date = date(2025, 3, 1)
    warehouse = warehouse_of()
    overwrite_partitions(
        curated(spark, make_raw_order("A"), make_raw_order("B")), lake.curated
    )
    second_batch_df = curated(
        spark,
        make_raw_order("A", order_date=earlier_date),
        make_raw_order("B", city=None),
    )
    overwrite_partitions(second_batch_df, lake.curated)
    jobs.rebuild(warehouse, read_for_loading(spark, lake))
    facts_df = join_facts_to_dimensions(warehouse.snapshot())
    assert to_sorted_tuples(facts_df, "order_id", "order_date") == [("A", earlier_date)]


def test_streamed_driver_is_backfilled_once_and_keeps_its_surrogate_key(
    spark, warehouse_of
):
    warehouse = warehouse_of()
    streamed_df = stitch_orders(
        parse_valid_events(messages(spark, lifecycle("A", driver_id="DEL2")))
    )
    to_warehouse(warehouse)(streamed_df, "batch 0")
    for age in (41, 42):
        orders = [
            make_raw_order(driver_id, driver_id=driver_id, driver_age=age)
            for driver_id in ("DEL1", "DEL2")
        ]
        jobs.load(warehouse, curated(spark, *orders))
    drivers = to_sorted_tuples(
        warehouse.snapshot().dim_driver, "driver_key", "driver_id", "driver_age"
    )
    assert drivers == [(1, "DEL1", 30), (2, "DEL2", 41)]


def test_missing_dimension_row_fails_fact_load(spark):
    orders_df = get_loadable_orders(
        curated(spark, make_raw_order("A", driver_id="unknown"))
    )
    with pytest.raises(PySparkException, match="no row in dim_driver for order A"):
        to_facts(orders_df, make_star(spark)).collect()


def test_marts_are_published_even_if_data_tests_fail(spark, warehouse_of):
    marts = Marts(
        warehouse_of(make_fact("A"), make_fact("A"), make_fact("B", zone_key=9))
    )
    marts.build()
    assert marts.test().failed == ["relationships(zone_key)", "unique(order_id)"]
    assert (
        spark.table("stg_orders").count()
        == spark.table("mart_distance_vs_time").count()
        == 3
    )
    assert to_sorted_tuples(spark.table("mart_delivery_summary")) == [
        ("Port Velmora", 12, 2, 30.0, 5.0, 0)
    ]


def test_summary_refresh_keeps_precision_when_extreme_value_is_replaced(
    spark, warehouse_of
):
    warehouse = warehouse_of(make_fact("absurd", distance_km=1e300), make_fact("kept"))
    marts = Marts(warehouse)
    marts.refresh_summary()
    jobs.load(
        warehouse,
        curated(
            spark, make_raw_order("absurd"), make_raw_order("new", city="Hasker Bay")
        ),
    )
    for _ in range(2):
        marts.refresh_summary()
    star = warehouse.snapshot()
    assert_same_table(marts.delivery_summary(), delivery_summary(star.fact_order, star))


def test_facts_upserted_during_refresh_are_counted_once(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(make_fact("A"))
    marts = Marts(warehouse)

    def upsert_then_snapshot(*args):
        monkeypatch.undo()
        warehouse.facts.upsert(make_df(spark, schemas.FACT_ORDER, [make_fact("B")]))
        return warehouse.snapshot(*args)

    monkeypatch.setattr(warehouse, "snapshot", upsert_then_snapshot)
    for _ in range(2):
        marts.refresh_summary()
    assert to_sorted_tuples(marts.delivery_summary(), "total_orders") == [(2,)]


def test_star_schema_round_trips_through_jdbc(
    spark, warehouse_of, tmp_path, monkeypatch
):
    """JDBC reads and writes are stubbed with a dictionary; the URL is a placeholder."""
    tables = {}
    database = Database("jdbc:example://nowhere/star", connections=4)

    def fake_save(writer, format, dbtable, url, **options):
        assert (format, url, options["numPartitions"]) == ("jdbc", database.url, 4)
        tables[dbtable] = writer._df

    def fake_load(_reader, format, dbtable=None, **options):
        if dbtable is None:
            return spark.sql(options["query"])
        assert options["partitionColumn"] in tables[dbtable].columns
        return tables[dbtable]

    source = warehouse_of(make_fact("A"))
    target = Warehouse(spark, str(tmp_path / "copy"))
    sharing.create_views(source)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    sharing.publish(source, database)
    assert sharing.import_star(target, database) == dict.fromkeys(TABLE_NAMES, 1)
    assert list(tables) == [
        *TABLE_NAMES,
        "mart_delivery_summary",
        "mart_distance_vs_time",
    ]
    assert collect_tables(target) == collect_tables(source)
