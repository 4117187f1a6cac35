"""End-to-end CLI tests that chain commands as an operator would, from CSV files to reports."""

import pytest

from doorstep import cli, schemas
from doorstep.sources.layers import overwrite_partitions
from doorstep.streaming.order_lake import StreamedOrders
from doorstep.warehouse.star import Warehouse
from tests.building import (
    curated,
    lifecycle,
    make_messages,
    make_raw_order,
    write_export,
    write_rows,
)
from tests.comparing import assert_same_table, to_sorted_tuples

CATCH_UP_ARGS = (
    "--topic @topic --checkpoint @progress --starting-position earliest --catch-up"
)


@pytest.fixture
def doorstep(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)

    def run(command: str, *extra_args: str) -> int:
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        return cli.main([*args, *extra_args])

    return run


def test_every_command_has_help(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "Run ingest, lake job" in capsys.readouterr().out


def test_daily_run_streaming_and_sql_end_to_end(spark, tmp_path, doorstep):
    write_export(tmp_path, [make_raw_order("A"), make_raw_order("B", time_picked=None)])
    live_events = lifecycle("C") + lifecycle("D", driver_id=None)
    write_rows(
        tmp_path / "topic" / "0.parquet", schemas.MESSAGE, make_messages(live_events)
    )

    source_args = "--export @export --dispatch-log @dispatch_log.parquet"
    assert doorstep(f"daily {source_args} --lake @lake --warehouse @star") == 0
    assert doorstep(f"stitch {CATCH_UP_ARGS} --to-lake @lake --to-warehouse @star") == 0
    assert doorstep("refresh-summary --warehouse @star") == 0
    statement = "SELECT city, total_orders FROM mart_delivery_summary"
    assert doorstep("sql --warehouse @star --save-to @answer", statement) == 0

    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("Port Velmora", 3)
    ]
    assert (
        StreamedOrders(spark, f"{tmp_path}/lake/curated_streaming").read().count() == 2
    )
    assert doorstep("marts --warehouse @star") == 1
    failing_facts = spark.read.parquet(f"{tmp_path}/star/failing_facts")
    assert to_sorted_tuples(failing_facts) == [("D", "not_null", "driver_key", None)]


def test_individual_batch_commands(spark, tmp_path, doorstep, capsys):
    write_export(
        tmp_path,
        [
            make_raw_order("A", restaurant_lon=-61.0),
            make_raw_order("B", driver_rating=6),
        ],
    )
    for command in (
        "ingest --export @export --dispatch-log @dispatch_log.parquet --lake @lake --strict",
        "curate --lake @lake --repair-signs --merge --quarantine",
        "load --lake @lake --warehouse @star --dates 2025-03-10 2025-03-10",
        "compact-facts --warehouse @star",
        "dashboard --warehouse @star",
        "unused-files --warehouse @star",
        "republish --lake @lake --to @",
        "backfill --topic lines:@messages --output @backfill",
    ):
        assert doorstep(command) == 0
    stdout = capsys.readouterr().out
    assert (
        "|2025-03-10|Port Velmora|30.0" in stdout and "star/fact_order/write=" in stdout
    )
    layers = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("backfill", "lake/curated")
    )
    assert_same_table(*[layer.select(schemas.STREAMED_ORDER.names) for layer in layers])
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/lake/quarantine"), "order_id"
    ) == [("B",)]
    assert (
        to_sorted_tuples(spark.read.json(f"{tmp_path}/messages"), "restaurant_lon")
        == [(61.0,)] * 4
    )


def test_topic_commands(tmp_path, doorstep, capsys):
    write_rows(
        tmp_path / "topic" / "0.parquet", schemas.MESSAGE, make_messages(lifecycle("A"))
    )
    for command, expected_output in (
        ("check-topic --topic @topic --output @malformed", "complete_orders"),
        ("backfill --topic @topic --output @backfill --to-lake @lake", ""),
        ("compact-stream --lake @lake", "|2025-03-10|Port Velmora|1"),
        (f"monitor status-board --path @board {CATCH_UP_ARGS}", ""),
        ("show status-board --path @board", "|delivered|"),
    ):
        assert doorstep(command) == 0
        assert expected_output in capsys.readouterr().out


def test_model_commands(spark, tmp_path, lake, doorstep, small_data):
    Warehouse(spark, f"{tmp_path}/star").start_from(small_data)
    overwrite_partitions(curated(spark, make_raw_order("A")), lake.curated)
    write_rows(
        tmp_path / "topic" / "0.parquet", schemas.MESSAGE, make_messages(lifecycle("B"))
    )
    for command in (
        "train --warehouse @star --model @eta",
        "score --model @eta --lake @lake --output @",
        f"score-live --model @eta --warehouse @star {CATCH_UP_ARGS} --output @live",
    ):
        assert doorstep(command) == 0
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/scores"), "order_id", "scorable"
    ) == [("A", True)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/live"), "order_id", "scorable"
    ) == [("B", False)]


def test_query_command_runs_named_query(spark, tmp_path, doorstep, small_data):
    assert (
        doorstep("query distance_outlier_profile --save-to @profile --data", small_data)
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 1
