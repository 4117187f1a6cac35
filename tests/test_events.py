import gzip
import json
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.events import codec, jobs, queries
from doorstep.events.codec import decode, parse_valid_events
from doorstep.events.stitching import stitch_orders
from doorstep.lake.sandbox import build_curated_orders
from doorstep.sources.topic import LinesTopic
from doorstep.streaming.queries import events_quarantine
from tests.building import (
    NOON,
    at,
    curated,
    lifecycle,
    messages,
    make_messages,
    make_payload,
    make_raw_order,
    write_data_folder,
)
from tests.comparing import assert_same_table, records, to_sorted_tuples


@pytest.fixture(scope="module")
def republished(spark, awkward_data):
    return queries.orders_to_events(spark, awkward_data)


def test_each_curated_order_produces_four_complete_messages(
    spark, awkward_data, republished
):
    expected = {}
    for order in records(build_curated_orders(spark, awkward_data)):
        times = [
            order[name].replace(microsecond=0) for name in schemas.ORDER_TIMES.names
        ]
        midpoint = (times[0] + (times[1] - times[0]) / 2).replace(microsecond=0)
        fields = {
            name: order[name] for name in ("order_id", *schemas.ORDER_DETAILS.names)
        }
        for status, time in zip(
            ("placed", "picked", "delivered", "cooking"), [*times, midpoint]
        ):
            event = fields | {"status": status, "timestamp": time.isoformat()}
            expected[order["order_id"], status] = time, event

    actual = to_sorted_tuples(republished)
    assert len(actual) == len(expected)
    assert {row[:2]: (row[2], json.loads(row[3])) for row in actual} == expected


def test_republished_orders_round_trip_through_stitching(
    spark, awkward_data, republished
):
    topic = republished.select(
        F.monotonically_increasing_id().alias("msg_offset"),
        F.col("event_time").alias("received_at"),
        "value",
    )
    columns = ["order_id", *schemas.ORDER_DETAILS.names, *schemas.TRIP_MEASURES.names]
    stitched = stitch_orders(parse_valid_events(topic))
    assert_same_table(
        stitched.select(columns),
        build_curated_orders(spark, awkward_data).select(columns),
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    value = make_payload(
        "A", "placed", NOON, restaurant_lat="north", driver_id=17, extra=[{"a": 1}]
    )
    [event] = records(decode(messages(spark, [(NOON, value)])))
    assert event["usable"] and event["missing_fields"] == []
    assert (event["restaurant_lat"], event["restaurant_lon"]) == (None, 61.0)
    assert event["driver_id"] == "17"


def test_payload_must_be_single_complete_json_object(spark, tmp_path):
    # Build intentionally malformed payloads.
    valid, mistyped = (
        make_payload("A", "placed", NOON, restaurant_lat=lat) for lat in (4.0, "x")
    )
    suffixes = [
        '],"x":[1',
        '],"payloads":[{}',
        ',{"status":"placed"}]}',
        "]}",
        ",{}",
        "}",
        "x",
    ]
    malformed = [
        payload + suffix for payload in (valid, mistyped) for suffix in suffixes
    ]
    malformed += [
        mistyped.replace("Port", "\\q"),
        mistyped[:-1],
        f"[{valid}]",
        "null",
        '""',
    ]
    duplicate_key = mistyped[:-1] + ',"n":1,"n":2}\n'
    topic = make_messages((NOON, value) for value in [*malformed, duplicate_key])
    data_dir = write_data_folder(tmp_path, order_messages=topic)

    decoded = queries.events_decode(spark, data_dir)
    assert to_sorted_tuples(
        decoded, "msg_offset", "is_object", "usable", "city", "restaurant_lon"
    ) == [
        *[(offset, False, False, None, None) for offset in range(len(malformed))],
        (len(malformed), True, True, "Port Velmora", 61.0),
    ]
    quarantined = to_sorted_tuples(
        events_quarantine(spark, data_dir), "msg_offset", "reason"
    )
    assert quarantined == [(offset, "not_json") for offset in range(len(malformed))]


def test_non_string_value_decodes_to_raw_json_text(spark):
    literals = ["1.50", "1e2", "-0", "1E999", "17", "true", "[1]", '"1.50"']
    topic = messages(
        spark, [(NOON, f'{{"a": 1.5, "order_id": {literal}}}') for literal in literals]
    )
    ids = [
        order_id
        for _, order_id in to_sorted_tuples(decode(topic), "msg_offset", "order_id")
    ]
    assert ids == [literal.strip('"') for literal in literals]


def test_check_topic_reports_each_malformed_message(spark, tmp_path):
    # Build intentionally malformed payloads.
    without_city = make_payload("B", "placed", NOON).replace('"city"', '"town"')
    topic = messages(spark, [*lifecycle("A"), (at(1), without_city), (at(2), "{cut")])
    [report] = records(jobs.check_topic(topic, str(tmp_path)))
    assert (report["format_errors"], report["complete_orders"]) == (2, 1)
    malformed = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/malformed").drop("status")
    )
    assert malformed == [(4, ["city"], without_city), (5, None, "{cut")]


def test_backfill_is_idempotent(spark, tmp_path):
    topic = messages(spark, lifecycle("A") + lifecycle("B", city=""))
    for _ in range(2):
        orders = jobs.backfill_orders(topic, str(tmp_path))
    assert to_sorted_tuples(orders, "order_id", "city") == [
        ("A", "Port Velmora"),
        ("B", None),
    ]


def test_lifecycle_lines_are_compressed_on_disk(spark, tmp_path):
    orders = curated(
        spark, *[make_raw_order(f"O{n}", city="Škoda") for n in range(200)]
    )
    jobs.write_lifecycle_lines(orders, str(tmp_path / "lines"))
    compressed = [file.read_bytes() for file in (tmp_path / "lines").glob("part-*")]
    decompressed = b"".join(map(gzip.decompress, compressed))
    assert sum(map(len, compressed)) < len(decompressed) / 5
    rows = to_sorted_tuples(LinesTopic(str(tmp_path / "lines")).read(spark), "value")
    assert len(rows) == 800
    assert sorted(value for (value,) in rows) == sorted(
        decompressed.decode().splitlines()
    )


def test_republished_messages_are_read_back_from_compressed_files(republished):
    files = republished.inputFiles()
    assert files and all(file.endswith(".txt.gz") for file in files)


def test_status_prefilter_only_parses_candidate_messages(spark, monkeypatch):
    # Intentionally Unicode-escape one payload and truncate another.
    escaped = make_payload("B", "picked", NOON).replace("picked", "p\\u0069cked")
    truncated = make_payload("C", "picked", NOON)[:-1]
    edge_cases = [escaped, truncated, make_payload("picked", "placed", NOON), None]
    topic = messages(spark, [*lifecycle("A"), *[(NOON, value) for value in edge_cases]])
    expected = to_sorted_tuples(parse_valid_events(topic).filter("status = 'picked'"))

    monkeypatch.setattr(codec, "decode", decode_spy := Mock(wraps=decode))
    picked = codec.parse_events_with_status(topic, "picked")
    assert to_sorted_tuples(picked) == expected
    assert to_sorted_tuples(picked, "order_id") == [("A",), ("B",)]
    assert decode_spy.call_args.args[0].count() == 4
