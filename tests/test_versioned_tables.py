from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.session import session_settings
from doorstep.sources import versioned
from doorstep.sources.versioned import ConcurrentWriteError, VersionedTable
from tests.building import make_df
from tests.comparing import data_files, to_sorted_tuples

SCHEMA = schemas.schema(key=schemas.TEXT, value=schemas.LONG)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, SCHEMA, [{"key": k, "value": v} for k, v in pairs]
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return partial(
        VersionedTable, spark, f"file://{tmp_path}/a [table] 100%", SCHEMA, ["key"]
    )


def test_upsert_replaces_all_rows_per_key_and_read_plan_is_a_single_scan(
    open_table, rows, capsys
):
    table = open_table()
    assert to_sorted_tuples(table.read()) == []
    table.overwrite(rows(("a", 1), ("a", 2), ("b", 3), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(rows(("a", 6), ("d", 7), (None, 8)))
    assert table.upsert(rows(("a", 9), ("c", None))) == 2
    expected = [("a", 9), ("b", 3), ("b", 3), ("c", None), ("d", 7), (None, 8)]
    assert to_sorted_tuples(open_table().read()) == expected
    open_table().read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_reads_have_snapshot_isolation(open_table, rows):
    table = open_table()
    table.overwrite(rows(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(rows(("a", 2)))
    assert to_sorted_tuples(snapshot_df) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(open_table, rows):
    table = open_table()
    table.overwrite(rows(("a", 1)))
    failing_expr = F.when(F.col("key") == "b", F.raise_error("outage")).otherwise(
        F.col("value")
    )
    with pytest.raises(PySparkException, match="outage"):
        table.upsert(
            rows(("a", 2), ("b", 2)).repartition(2).withColumn("value", failing_expr)
        )
    assert to_sorted_tuples(open_table().read()) == [("a", 1)]


def test_batch_replayed_after_restart_is_skipped(open_table, rows):
    assert open_table().append(rows(("a", 1)), "batch 0", total=1) == 1
    assert open_table().append(rows(("a", 1)), "batch 0", total=2) == 0
    assert to_sorted_tuples(open_table().read()) == [("a", 1)]
    assert open_table().version.notes == {"total": 1}


def test_second_commit_of_concurrent_writes_fails(open_table, rows, monkeypatch):
    original_write_parquet = versioned.write_parquet

    def write_with_concurrent_commit(*args, **kwargs):
        monkeypatch.undo()
        open_table().append(rows(("quick", 1)))
        return original_write_parquet(*args, **kwargs)

    monkeypatch.setattr(versioned, "write_parquet", write_with_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        open_table().append(rows(("slow", 1)))
    assert to_sorted_tuples(open_table().read()) == [("quick", 1)]


def test_write_from_stale_snapshot_is_rejected(open_table, rows):
    table = open_table()
    table.overwrite(rows(("a", 1)))
    stale_df = table.read()
    open_table().upsert(rows(("b", 2)))
    with pytest.raises(ConcurrentWriteError):
        table.overwrite(stale_df)
    table.overwrite(table.read())
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_cloned_table_leaves_source_files_untouched(open_table, rows, tmp_path):
    source_dir = tmp_path / "origin"
    table = open_table()
    rows(("a", 1), ("b", 2)).write.parquet(str(source_dir))
    source_files = data_files(source_dir)
    table.start_from(str(source_dir))
    table.upsert(rows(("a", 3)))
    table.overwrite(table.read())
    table.purge(timedelta(0))
    assert to_sorted_tuples(table.read()) == [("a", 3), ("b", 2)]
    assert data_files(source_dir) == source_files


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_small_writes_are_compacted_and_keep_latest_values(
    open_table, rows, monkeypatch, partition_by
):
    monkeypatch.setattr(versioned, "MAX_SMALL_WRITES", 2)
    table = open_table(partition_by=partition_by)
    for value in range(4):
        table.upsert(rows(("a", value), (f"only in {value}", value)))
    assert len({name.split("/")[0] for name in table.version.files}) <= 2
    assert to_sorted_tuples(table.read(), "value") == [(0,), (1,), (2,), (3,), (3,)]


def test_upsert_reads_and_rewrites_only_files_with_matching_key_ranges(
    open_table, rows, tmp_path
):
    table = open_table()
    table.overwrite(rows(*[(f"{i:04}", i) for i in range(500)]).coalesce(1))
    [base_file] = data_files(tmp_path)
    table.upsert(rows(("", 0), ("0500", 0), ("0501", 0), ("odd key", 0)))
    # Corrupt the base file's row data so that reading more than the Parquet footer would fail.
    base_file.with_name(f".{base_file.name}.crc").unlink()
    base_file.write_bytes(b"PAR1" + b"\xff" * 500 + base_file.read_bytes()[504:])

    updates_df = rows(("", 1), ("0501", 1), ("0502", 1), ("odd key", 1))
    table.upsert(updates_df)
    assert to_sorted_tuples(table.read(keys=updates_df)) == to_sorted_tuples(updates_df)
    assert any(name.endswith(base_file.name) for name in table.version.files)


def test_write_amplification_stays_bounded_with_random_keys(spark, open_table):
    def upsert_batch(batch_id):
        """Upsert 100 new keys plus the 100 keys added by the previous batch."""
        ids_df = spark.range(100 * batch_id, 100 * batch_id + 200, numPartitions=1)
        table.upsert(
            ids_df.select(F.md5(ids_df.id.cast("string")), F.lit(batch_id)).toDF(
                "key", "value"
            )
        )

    table = open_table()
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        for batch_id in range(5):
            upsert_batch(batch_id)
        files_before = table.version.files
        upsert_batch(5)
    assert table.scan(table.version.files.keys() - files_before.keys()).count() == 300
    expected = [(batch_id, 100) for batch_id in range(5)] + [(5, 200)]
    assert to_sorted_tuples(table.read().groupBy("value").count()) == expected


def test_purge_deletes_replaced_files_after_retention_except_from_other_runs(
    open_table, rows
):
    open_table().overwrite(rows(("a", 1)).coalesce(1))
    table = open_table()
    for value in (2, 3):
        table.overwrite(rows(("a", value)).coalesce(1))
    table.purge()
    assert len(table.unused_files()) == 2
    table.purge(timedelta(0))
    [other_run_file] = table.unused_files()
    assert Path(other_run_file.removeprefix("file:")).exists()
    assert to_sorted_tuples(table.read()) == [("a", 3)]
