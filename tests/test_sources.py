import gzip
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from doorstep import schemas
from doorstep.sources.csv_files import MissingColumnsError, read_columns, read_lines
from doorstep.sources.files import Folder
from doorstep.sources.layers import (
    merge_partitions,
    overwrite_partitions,
    read_partitions,
)
from doorstep.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_root,
)
from doorstep.sources.topic import (
    FolderTopic,
    KafkaTopic,
    LinesTopic,
    from_kafka_records,
    topic_at,
)
from tests.awkward import CITIES, EDGE_CASE_CITIES
from tests.building import make_df
from tests.comparing import assert_same_rows, data_files, to_sorted_tuples

PARTITIONED_ORDER_SCHEMA = schemas.schema(
    order_id=schemas.TEXT, order_date=schemas.DATE, city=schemas.TEXT
)
MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


def make_orders_df(spark, *orders):
    return make_df(
        spark,
        PARTITIONED_ORDER_SCHEMA,
        [
            dict(zip(PARTITIONED_ORDER_SCHEMA.names, order, strict=True))
            for order in orders
        ],
    )


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3001)]
    (tmp_path / "large.csv").write_text("﻿" + "\r\n".join(lines), encoding="utf-8")
    (tmp_path / "small.csv").write_text("line 1\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = read_lines(session, str(tmp_path))
    assert to_sorted_tuples(lines_df, "line_no", "line_text") == [
        (1, "line 1"),
        *enumerate(lines, 1),
    ]


def test_read_columns_resolves_headers_per_file(spark, tmp_path):
    (tmp_path / "usual.csv").write_text('id,city,note\n1," A, ""B"" ",x\n2,,\n')
    (tmp_path / "turned [2] 100%.csv").write_text("extra,city,id\nx,C,3\nx\n")
    df = read_columns(spark, str(tmp_path), ["id", "city", "note"], optional=["note"])
    expected = [
        ("1", ' A, "B" ', "x"),
        ("2", None, None),
        ("3", "C", None),
        (None, None, None),
    ]
    assert to_sorted_tuples(df) == expected
    with pytest.raises(MissingColumnsError, match="turned.* lacks the columns note"):
        read_columns(spark, str(tmp_path), ["id", "note"])


def test_header_parsing_handles_gzip_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\ufeffcity,id\nA,1\n".encode())
    )
    (tmp_path / "blank.csv").write_text("\n")
    assert to_sorted_tuples(read_columns(spark, str(tmp_path), ["id", "city"])) == [
        ("1", "A")
    ]


def test_city_partition_values_round_trip(spark, tmp_path):
    cities = [
        *CITIES,
        *EDGE_CASE_CITIES,
        "a\0b",
        "..",
        "a=b",
        "a\nb",
        "*?[x]{y}",
        "%41",
        "ạ" * 50,
    ]
    overwrite_partitions(
        make_orders_df(spark, *[("O", MONDAY, city) for city in cities]), str(tmp_path)
    )
    stored_df = read_partitions(spark, PARTITIONED_ORDER_SCHEMA, str(tmp_path))
    assert_same_rows(
        to_sorted_tuples(stored_df, "city"), [(city or None,) for city in cities]
    )
    assert (
        read_partitions(
            spark, PARTITIONED_ORDER_SCHEMA, str(tmp_path), city="ạ" * 50
        ).count()
        == 1
    )


def test_overwrite_and_read_skip_unrelated_partitions(spark, tmp_path):
    path = str(tmp_path)
    initial_orders = [("1", MONDAY, "A"), ("2", MONDAY, "B"), ("3", TUESDAY, "A")]
    overwrite_partitions(make_orders_df(spark, *initial_orders), path)
    unrelated_files = data_files(tmp_path) - data_files(
        tmp_path / f"order_date={MONDAY}" / "city=A"
    )
    overwrite_partitions(make_orders_df(spark, ("4", MONDAY, "A")), path)
    assert len(unrelated_files) == 2 and unrelated_files < data_files(tmp_path)

    for file in unrelated_files:
        file.write_text("corrupted on purpose, so that opening it would fail")
    partition_df = read_partitions(
        spark, PARTITIONED_ORDER_SCHEMA, path, "A", (MONDAY, MONDAY)
    )
    assert to_sorted_tuples(partition_df) == [("4", MONDAY, "A")]


def test_merge_creates_layer_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "layer")
    merge_partitions(
        make_orders_df(spark, ("1", MONDAY, None), ("2", MONDAY, None)), path
    )
    for _ in range(2):
        merge_partitions(
            make_orders_df(spark, ("2", MONDAY, None), ("3", MONDAY, None)), path
        )
    assert to_sorted_tuples(
        read_partitions(spark, PARTITIONED_ORDER_SCHEMA, path), "order_id"
    ) == [("1",), ("2",), ("3",)]


def test_merge_removes_moved_orders_from_partitions_with_no_incoming_rows(
    spark, tmp_path
):
    path = str(tmp_path / "layer")
    merge_partitions(
        make_orders_df(
            spark, ("1", MONDAY, "A"), ("2", MONDAY, "A"), ("3", MONDAY, "B")
        ),
        path,
    )
    moved_orders = [("1", TUESDAY, "A"), ("3", TUESDAY, "A")]
    assert merge_partitions(make_orders_df(spark, *moved_orders), path) == 3
    assert to_sorted_tuples(
        read_partitions(spark, PARTITIONED_ORDER_SCHEMA, path)
    ) == sorted([*moved_orders, ("2", MONDAY, "A")])


def test_scratch_space_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch_scope():
        scratch_dir = Path(scratch_folder(spark, "test"))
        scratch_dir.mkdir()
        [file] = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert str(scratch_dir.parent) in file
    assert not scratch_dir.exists() and not Path(file.removeprefix("file:")).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)


def test_folder_refuses_to_delete_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_own("precious")


def test_topic_uri_parsing():
    assert topic_at("/data/topic") == FolderTopic("/data/topic")
    assert topic_at("lines:s3a://data/topic") == LinesTopic("s3a://data/topic")
    assert topic_at("kafka://a:1,b:2/order-events") == KafkaTopic(
        "a:1,b:2", "order-events"
    )
    with pytest.raises(ValueError):
        topic_at("kafka://a:1")


def test_kafka_offsets_stay_unique_and_ordered_within_partitions(spark):
    kafka_df = spark.sql("""
        SELECT partition, offset, current_timestamp() AS timestamp, binary(text) AS value
        FROM VALUES (0, 7L, 'a'), (0, 8L, 'c'), (900, 7L, 'b') AS sent(partition, offset, text)
        """)
    messages_df = from_kafka_records(kafka_df)
    assert messages_df.schema.toNullable() == schemas.MESSAGE
    assert list(
        dict(to_sorted_tuples(messages_df, "msg_offset", "value")).values()
    ) == ["a", "b", "c"]
