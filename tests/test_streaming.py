"""Test behaviour across micro-batches and runs: restarts, replays, failures and timeouts."""

import time
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random
from statistics import fmean
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from doorstep import schemas
from doorstep.catalog import QUERIES
from doorstep.rules import MILESTONES
from doorstep.sources.files import Folder
from doorstep.sources.topic import FolderTopic, LinesTopic
from doorstep.specs import expand_includes, sql_spec
from doorstep.streaming import queries, replay, stitch
from doorstep.streaming.boards import LifecycleValidationBoard
from doorstep.streaming.bounded_stitch import SessionizedOrders
from doorstep.streaming.deadlines import LateDeliveryAlerts, OrphanOrders
from doorstep.streaming.driver_sessions import DriverSessions
from doorstep.streaming.final_orders import FinalOrders
from doorstep.streaming.heavy_hitters import BusiestRestaurants
from doorstep.streaming.hygiene import DeduplicatedEvents
from doorstep.streaming.order_lake import StreamedOrders
from doorstep.streaming.subscription import Subscription, await_all, running
from doorstep.streaming.windows import SlidingLateRate, StatusCounts
from tests.brute_force import group_by
from tests.building import (
    NOON,
    at,
    lifecycle,
    make_messages,
    make_payload,
    write_data_folder,
    write_rows,
)
from tests.comparing import (
    assert_same_rows,
    data_files,
    records,
    run_sql,
    to_sorted_tuples,
)
from tests.sessions import side_by_side


class StreamingHarness:
    """A test topic and job checkpoint. Each ``run`` restarts the job from that checkpoint."""

    def __init__(self, spark, folder: Path):
        self.spark = spark.newSession()
        self.spark.conf.set("spark.sql.shuffle.partitions", "2")
        self.output = str(folder / "output")
        self._folder = folder
        self._first_offsets = count(step=1_000_000)

    def subscription(self, position: str = "earliest") -> Subscription:
        topic_dir = str(self._folder / "topic")
        checkpoint_dir = str(self._folder / "checkpoint")
        return Subscription(
            self.spark, FolderTopic(topic_dir), checkpoint_dir, position, None
        )

    def send(self, messages) -> None:
        start_offset = next(self._first_offsets)
        file = self._folder / "topic" / f"{start_offset}.parquet"
        write_rows(file, schemas.MESSAGE, make_messages(messages, start_offset))

    def run(self, start_job, messages=(), position: str = "earliest") -> None:
        if messages:
            self.send(messages)
        await_all(start_job(self.subscription(position)))


@pytest.fixture
def topic(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@pytest.fixture
def lake_orders(topic):
    return StreamedOrders(topic.spark, topic.output)


def make_assembly_job(*sinks, **options):
    return lambda subscription: stitch.start_order_assembly(
        subscription, *sinks, **options
    )


def test_results_match_specs_with_small_micro_batches(spark, awkward_data, monkeypatch):
    def run_query(session, name):
        return to_sorted_tuples(QUERIES[name](session, awkward_data))

    query_names = [
        "stream_stitch_time_bounded",
        "stream_stitch_idle_timeout",
        "stream_sla_breach_alerts",
        "stream_conformance",
        "stream_orders_per_window",
        "stream_driver_sessions",
    ]
    messages_per_core = 120 / spark.sparkContext.defaultParallelism
    monkeypatch.setattr(replay, "MESSAGES_PER_CORE_AND_BATCH", messages_per_core)
    with side_by_side(spark, run_query, query_names) as futures:
        for name, future in futures.items():
            assert_same_rows(
                future.result(), to_sorted_tuples(run_sql(sql_spec(name), awkward_data))
            )


def test_checkpoint_overrides_starting_position(topic, lake_orders):
    job = make_assembly_job(lake_orders.add)
    topic.run(job, lifecycle("backlog"), "latest")
    assert not Path(topic.output).exists()
    topic.run(job, lifecycle("sent while stopped"), "latest")
    topic.run(job, position="earliest")
    assert to_sorted_tuples(lake_orders.read(), "order_id") == [("sent while stopped",)]
    assert lake_orders.table.version.number == 1


def test_sink_failure_fails_job_and_batch_replay_is_idempotent(topic, lake_orders):
    late_rate = SlidingLateRate(topic.spark, f"{topic.output}-rate")
    monitoring_sink = Mock(side_effect=[OSError("monitoring is down"), None])
    job = make_assembly_job(lake_orders.add, late_rate.add, monitoring_sink)
    with pytest.raises(StreamingQueryException, match="monitoring is down"):
        topic.run(job, lifecycle("A"))
    topic.run(job)
    assert monitoring_sink.call_count == 2
    assert len(data_files(Path(topic.output))) == 1
    assert to_sorted_tuples(late_rate.read(), "delivered_orders") == [(1,)] * 4


def test_idle_timers_reset_on_each_message_and_persist_across_restarts(
    topic, lake_orders
):
    def get_last_seen() -> dict:
        state_df = stitch.read_order_state(topic.subscription())
        return dict(to_sorted_tuples(state_df, "order_id", "last_seen_at"))

    active, idle, abandoned = map(lifecycle, ("active", "idle", "abandoned"))
    job = make_assembly_job(lake_orders.add)
    topic.run(job, active[:1] + idle[:3] + abandoned[:1])
    before = get_last_seen()
    topic.run(job, active[1:2])
    after = get_last_seen()
    assert after["active"] > before["active"] and after["idle"] == before["idle"]

    time.sleep(0.2)
    short_timeout_job = make_assembly_job(
        lake_orders.add, idle_timeout=timedelta(seconds=0.1)
    )
    topic.run(short_timeout_job, idle[3:] + abandoned[1:2])
    time.sleep(0.2)
    topic.run(short_timeout_job, [(NOON, None)])
    assert lake_orders.read().isEmpty()
    assert list(get_last_seen()) == ["active"]


def test_running_stream_evicts_idle_orders_without_new_messages(topic):
    topic.send(lifecycle("A")[:2])
    subscription = replace(
        topic.subscription(), trigger_interval=timedelta(seconds=0.1)
    )
    sink, deadline = Mock(), time.monotonic() + 120
    with running(
        make_assembly_job(sink, idle_timeout=timedelta(seconds=0.5))(subscription)
    ) as [query]:
        while not any(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        ):
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    assert stitch.read_order_state(subscription).isEmpty()
    sink.assert_not_called()


def test_restart_retains_all_order_state_with_timers_from_last_message(
    spark, awkward_data
):
    stop_at, expected = datetime(2025, 3, 28, 12), []
    events = records(
        run_sql(expand_includes("FROM {{decoded_messages}} WHERE usable"), awkward_data)
    )
    for order_id, order_events in group_by(
        events, lambda event: event["order_id"]
    ).items():
        seen_milestones = [
            status
            for status in MILESTONES
            if any(row["status"] == status for row in order_events)
        ]
        run_no = 1 if all(row["received_at"] < stop_at for row in order_events) else 2
        expected.append(
            (order_id, ",".join(seen_milestones), len(seen_milestones) == 3, run_no)
        )
    state_df = queries.stream_wall_clock_expiry(
        spark, awkward_data, stop_at.replace(tzinfo=UTC)
    )
    assert_same_rows(to_sorted_tuples(state_df), expected)


def test_compaction_keeps_latest_versions_in_one_file_per_partition(
    spark, awkward_data
):
    orders = records(run_sql(sql_spec("stream_stitch_to_lake"), awkward_data))
    partitions = group_by(orders, lambda order: (order["order_date"], order["city"]))
    expected = [
        (
            *partition,
            len(rows),
            sum(row["is_late"] for row in rows),
            fmean(row["delivery_time_min"] for row in rows),
        )
        for partition, rows in partitions.items()
    ]
    report = to_sorted_tuples(queries.stream_lake_compaction(spark, awkward_data))
    assert_same_rows([row[:-2] for row in report], expected)
    files_before, files_after = zip(*[row[-2:] for row in report], strict=True)
    assert min(files_before) >= 1 and max(files_before) > 1 and set(files_after) == {1}


def test_interrupted_compaction_loses_no_orders(topic, lake_orders, monkeypatch):
    topic.run(
        make_assembly_job(lake_orders.add), lifecycle("A") + lifecycle("B", city=None)
    )
    monkeypatch.setattr(Folder, "create_json", Mock(side_effect=OSError))
    with pytest.raises(OSError):
        lake_orders.compact()
    assert to_sorted_tuples(
        StreamedOrders(topic.spark, topic.output).read(), "order_id"
    ) == [("A",), ("B",)]


def test_events_are_deduplicated_across_restarts(topic):
    events = DeduplicatedEvents(topic.spark, topic.output)
    topic.run(events.start, lifecycle("A")[:2] * 2)
    topic.run(events.start, lifecycle("A", city="told differently")[:3])
    city_by_status = dict(to_sorted_tuples(events.read(), "status", "city"))
    assert events.read().count() == 3
    assert (city_by_status["placed"], city_by_status["picked"]) == (
        "Port Velmora",
        "told differently",
    )


def test_verdicts_and_malformed_message_count_update_incrementally(topic):
    board = LifecycleValidationBoard(topic.spark, topic.output)
    topic.run(board.start, [lifecycle("A")[0], (NOON, None)])
    assert to_sorted_tuples(board.read(), "verdict") == [("in_progress",)]
    topic.run(board.start, [lifecycle("A")[2], (NOON, "{}")])
    assert to_sorted_tuples(board.read(), "verdict", "first_wrong_status") == [
        ("wrong", "picked")
    ]
    assert board.malformed_messages() == 2


def test_alert_fires_without_new_messages_for_the_order(topic):
    alerts = LateDeliveryAlerts(topic.spark, topic.output)
    topic.run(alerts.start, [(NOON, make_payload("A", "picked", NOON)), (at(45), None)])
    assert alerts.read().isEmpty()
    topic.run(alerts.start, [(at(46), None)])
    assert to_sorted_tuples(alerts.read(), "order_id", "deadline", "resolved_at") == [
        ("A", at(45), None)
    ]
    topic.run(alerts.start, [(at(50), make_payload("A", "delivered", at(30)))])
    assert to_sorted_tuples(alerts.read(), "order_id", "resolved_at") == [("A", at(50))]


def test_late_message_retracts_orphan_order(topic):
    orphans = OrphanOrders(topic.spark, topic.output)
    completed, resumed, orphaned = map(lifecycle, ("completed", "revived", "lost"))
    topic.run(orphans.start, [*completed[:3], resumed[0], orphaned[1], (at(200), None)])
    assert orphans.read().count() == 3
    topic.run(orphans.start, [(at(201), completed[3][1]), (at(201), resumed[1][1])])
    assert to_sorted_tuples(orphans.read()) == [
        ("lost", "placed,picked,delivered", 1, at(10))
    ]


def test_timed_out_session_is_emitted_and_evicted_from_state(topic):
    orders = SessionizedOrders(topic.spark, topic.output)
    topic.run(orders.start, lifecycle("over") + lifecycle("open", at(300)))
    checkpoint_dir = topic.subscription().checkpoint_of("idle_timeout_stitch")
    state_df = topic.spark.read.format("statestore").load(checkpoint_dir)
    assert to_sorted_tuples(orders.read(), "order_id") == [("over",)]
    assert to_sorted_tuples(state_df.select("key.order_id")) == [("open",)]


@pytest.mark.parametrize("job", [SessionizedOrders, DriverSessions])
def test_messages_behind_watermark_are_retained_and_counted(topic, job):
    table = job(topic.spark, topic.output)
    late_messages = lifecycle("lagging", at(-600))
    topic.run(table.start, lifecycle("first"))
    topic.run(table.start, late_messages + lifecycle("in time", at(30)))
    assert (
        to_sorted_tuples(table.lagging.read(), "received_at", "value") == late_messages
    )
    assert table.lagging.count() == 4


def test_final_order_is_emitted_immediately_and_exactly_once_even_if_late(topic):
    orders = FinalOrders(topic.spark, topic.output)
    split_messages = lifecycle("split")
    topic.run(
        orders.start, [*lifecycle("first"), *split_messages[:3], (at(30 * 1440), None)]
    )
    assert to_sorted_tuples(orders.read(), "order_id") == [("first",)]

    late_messages = lifecycle("lagging", at(-600))
    duplicate_order = lifecycle("first", at(5000))
    topic.run(
        orders.start,
        late_messages + duplicate_order + split_messages[3:] + lifecycle("open")[:1],
    )
    expected = [("first", NOON), ("lagging", at(-600)), ("split", NOON)]
    assert to_sorted_tuples(orders.read(), "order_id", "time_ordered") == expected
    open_orders_df = orders.progress.read().dropna("all", subset=list(MILESTONES))
    assert to_sorted_tuples(open_orders_df, "order_id") == [("open",)]


def test_final_order_is_emitted_exactly_once_when_progress_upsert_fails(
    topic, monkeypatch
):
    failing_job = FinalOrders(topic.spark, topic.output)
    monkeypatch.setattr(
        failing_job.progress, "upsert", Mock(side_effect=OSError("outage"))
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        topic.run(failing_job.start, lifecycle("A") + lifecycle("B")[:3])
    orders = FinalOrders(topic.spark, topic.output)
    topic.run(orders.start, lifecycle("A") + lifecycle("B")[3:])
    assert to_sorted_tuples(orders.read(), "order_id") == [("A",), ("B",)]


def test_window_counts_include_arbitrarily_late_messages(topic):
    counts = StatusCounts(topic.spark, topic.output)
    topic.run(counts.start, lifecycle("A")[:1] + lifecycle("later", at(6000)))
    topic.run(counts.start, lifecycle("A")[:1] + lifecycle("B")[:1])
    assert to_sorted_tuples(counts.read())[0] == (NOON, "Port Velmora", "placed", 3, 2)


def test_order_replayed_or_corrected_after_eviction_is_counted_once(topic):
    late_rate = SlidingLateRate(topic.spark, topic.output)
    short_timeout_job = make_assembly_job(
        late_rate.add, idle_timeout=timedelta(milliseconds=1)
    )
    topic.run(
        short_timeout_job, lifecycle("replayed") + lifecycle("corrected", city="wrong")
    )
    topic.run(
        short_timeout_job,
        lifecycle("replayed") + lifecycle("corrected", at(120), city="right"),
    )
    totals = to_sorted_tuples(late_rate.read(), "city", "delivered_orders")
    assert totals == [("Port Velmora", 1)] * 4 + [("right", 1)] * 4


def test_lines_are_stitched_across_files_restarts_and_shuffle_partition_changes(
    topic, lake_orders
):
    topic_dir = Path(topic.subscription().topic.path)
    subscription = replace(topic.subscription(), topic=LinesTopic(str(topic_dir)))
    lines = [value for _, value in lifecycle("A")]
    topic_dir.mkdir()
    # The second file starts with an intentionally malformed line.
    for i, file_lines in enumerate([lines[2:], ["{cut", *lines[:2]], lines[2:]]):
        (topic_dir / f"{i}.txt").write_text("\n".join(file_lines))
        await_all(make_assembly_job(lake_orders.add)(subscription))
        topic.spark.conf.set("spark.sql.shuffle.partitions", "7")
    assert to_sorted_tuples(lake_orders.read(), "order_id", "delivery_time_min") == [
        ("A", 10.0)
    ]


def test_earliest_offsets_take_precedence_when_broker_clock_moves_backwards(
    spark, tmp_path
):
    next_day = at(24 * 60)
    messages = lifecycle("A", next_day) + lifecycle("A") + [(next_day, None)] * 10
    data_dir = write_data_folder(tmp_path, order_messages=make_messages(messages))
    orders_df = queries.stream_stitch_time_bounded(spark, data_dir)
    assert to_sorted_tuples(orders_df, "order_id", "time_ordered") == [("A", next_day)]


def test_replay_evicts_state_incrementally_despite_outlier_arrival_times(
    topic, monkeypatch
):
    cores = topic.spark.sparkContext.defaultParallelism
    monkeypatch.setattr(replay, "MESSAGES_PER_CORE_AND_BATCH", 12 / cores)
    daily_messages = [
        message
        for day in range(8)
        for message in lifecycle(f"day {day}", at(day * 1440))
    ]
    topic.send(
        [(at(30 * 1440), None), *daily_messages, *lifecycle("stray", at(-30 * 1440))]
    )
    orders = SessionizedOrders(topic.spark, topic.output)
    started_queries = []

    def start_job(subscription):
        started_queries.append(orders.start(subscription))
        return started_queries

    messages_df = topic.subscription().topic.read(topic.spark)
    replay.TopicReplay(topic.spark).run_until_closed(messages_df, start_job)
    assert orders.read().count() == 9 and orders.lagging.count() == 0
    eviction_counts = [
        progress.stateOperators[0].numRowsRemoved
        for progress in started_queries[0].recentProgress
    ]
    assert sum(eviction_counts) == 9 and max(eviction_counts) < 9


def test_finds_heavy_hitters_with_far_fewer_counters_than_restaurants(topic):
    heavy_hitters = BusiestRestaurants(topic.spark, topic.output, min_share=0.05)
    rng, exact_counts = Random(7), Counter()
    for hot_key in ("early", "middle", "late"):
        restaurant_ids = (
            ["always"] * 60 + [hot_key] * 200 + [f"R{rng.random()}" for _ in range(740)]
        )
        exact_counts.update(restaurant_ids)
        payloads = [
            make_payload("A", "placed", NOON, restaurant_id=restaurant_id)
            for restaurant_id in [*restaurant_ids, None]
        ]
        topic.run(
            heavy_hitters.start, [(NOON, payload) for payload in [*payloads, None]]
        )

    actual = to_sorted_tuples(heavy_hitters.read())
    assert [row[0] for row in actual] == ["always", "early", "late", "middle"]
    for restaurant_id, estimate, total in actual:
        assert total == exact_counts.total()
        assert 0 <= exact_counts[restaurant_id] - estimate <= total * 0.05 / 4


def test_restaurant_counts_are_exact_at_low_cardinality(spark, awkward_data):
    events = records(run_sql(sql_spec("events_decode"), awkward_data))
    exact_counts = Counter(
        event["restaurant_id"] for event in events if event["usable"]
    )
    del exact_counts[None]
    expected = [
        (*id_and_count, exact_counts.total()) for id_and_count in exact_counts.items()
    ]
    assert_same_rows(
        to_sorted_tuples(queries.approx_busiest_restaurants(spark, awkward_data)),
        expected,
    )


@pytest.fixture
def backlog(tmp_path, monkeypatch) -> str:
    """Write a data directory with one message per minute, enough to fill five state partitions."""
    monkeypatch.setattr(stitch, "MESSAGES_PER_PARTITION", 8)
    messages = [
        (at(minute), make_payload(f"O{minute}", "placed", at(minute)))
        for minute in range(40)
    ]
    return write_data_folder(tmp_path / "data", order_messages=make_messages(messages))


@pytest.fixture
def state_layouts(monkeypatch) -> list[tuple[int, int]]:
    """Record the partition and block counts that each stitching job requests at startup."""
    layouts = []
    original_for_each_batch = Subscription.for_each_batch

    def record_layout_and_start(subscription, job_name, *args):
        num_partitions = int(
            subscription.spark.conf.get("spark.sql.shuffle.partitions")
        )
        layouts.append((num_partitions, subscription.settled(job_name, "blocks", 0)))
        return original_for_each_batch(subscription, job_name, *args)

    monkeypatch.setattr(Subscription, "for_each_batch", record_layout_and_start)
    return layouts


def test_catch_up_partitions_state_by_backlog_size(topic, backlog, state_layouts):
    queries.stream_stitch_to_lake(topic.spark, backlog)
    assert state_layouts == [(5, 80)]
    assert topic.spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_restarting_job_sizes_state_layout_for_all_runs(topic, backlog, state_layouts):
    state_df = queries.stream_wall_clock_expiry(
        topic.spark, backlog, at(4).replace(tzinfo=UTC)
    )
    assert state_layouts == [(5, 80)] * 2
    assert Counter(to_sorted_tuples(state_df, "clock_set_in_run")) == {
        (1,): 4,
        (2,): 36,
    }


def test_replay_partitions_state_by_replayed_message_count(
    topic, backlog, state_layouts
):
    queries.stream_stitch_from_latest(topic.spark, backlog, at(8).replace(tzinfo=UTC))
    assert state_layouts == [(4, 64)]
