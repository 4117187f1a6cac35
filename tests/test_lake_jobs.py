from pathlib import Path

import pyarrow.parquet as pq
import pytest

from doorstep import schemas
from doorstep.lake import jobs
from doorstep.lake.casting import OPTIONAL_COLUMNS
from doorstep.lake.cleansing import cleanse, get_rejected_rows
from doorstep.lake.repair import repair_flipped_signs
from doorstep.sources.csv_files import MissingColumnsError
from doorstep.specs import expand_includes
from tests.building import (
    NAN,
    at,
    curated,
    make_df,
    make_raw_order,
    write_csv,
    write_export,
)
from tests.comparing import assert_same_table, data_files, run_sql, to_sorted_tuples


def test_ingest_overwrites_raw_layer_and_keeps_microsecond_precision(
    spark, tmp_path, lake
):
    export = write_export(tmp_path, [make_raw_order("A"), make_raw_order("B")])
    assert [jobs.run_ingest(spark, export, lake) for _ in range(2)] == [2, 2]
    expected_df = make_df(
        spark, schemas.RAW_ORDER, [make_raw_order("A"), make_raw_order("B")]
    )
    assert_same_table(jobs.RawBatch(lake.raw).read(spark), expected_df)
    for file in data_files(Path(lake.raw)):
        assert pq.read_schema(file).field("time_ordered").type.unit == "us"


def test_ingest_reports_rejected_file_and_missing_columns(
    spark, tmp_path, lake, caplog
):
    export = write_export(tmp_path, [make_raw_order("A")])
    Path(export.path, "short.csv").write_text("ID,Delivery_person_ID\nB,DEL1\n")
    expected_error = "short.csv lacks the columns Delivery_person_Age,"
    with pytest.raises(MissingColumnsError, match=expected_error):
        jobs.run_ingest(spark, export, lake, strict=True)
    assert not Path(lake.raw).exists()
    assert jobs.run_ingest(spark, export, lake) == 1
    assert expected_error in caplog.text


def test_csv_batch_tolerates_missing_optional_columns_and_malformed_values(
    spark, tmp_path, lake
):
    orders = [
        make_raw_order("A"),
        make_raw_order("A"),
        make_raw_order("B", time_picked="soon"),
    ]
    columns = [name for name in schemas.RAW_ORDER.names if name not in OPTIONAL_COLUMNS]
    write_csv(tmp_path / "drop.csv", {name: name for name in columns}, orders)

    counts = jobs.run_lake(
        spark, jobs.RawBatch(str(tmp_path / "drop.csv"), "csv"), lake
    )

    assert counts == jobs.LakeCounts(raw_rows=3, cleansed_rows=1, curated_rows=1)
    expected_df = curated(spark, make_raw_order("A", **dict.fromkeys(OPTIONAL_COLUMNS)))
    assert_same_table(jobs.read_curated(spark, lake), expected_df)
    assert_same_table(
        jobs.read_cleansed(spark, lake), expected_df.drop(*schemas.TRIP_MEASURES.names)
    )


def test_dirty_csv_batch_matches_sql_spec(spark, tmp_path, lake, medium_data):
    raw_rows = run_sql("FROM raw_orders_text", medium_data).to_pylist()
    for i, columns in enumerate(
        [schemas.RAW_ORDER.names, schemas.RAW_ORDER.names[::-1]]
    ):
        file = tmp_path / "drop" / f"{i}.csv"
        write_csv(file, dict(zip(columns, columns)), raw_rows[i::2])
    counts = jobs.run_lake(spark, jobs.RawBatch(str(tmp_path / "drop"), "csv"), lake)
    assert counts.raw_rows == len(raw_rows)
    spec_sql = expand_includes(
        "WITH raw_orders AS {{typed_text_orders}} FROM {{lake_batch_job}}"
    )
    assert_same_table(jobs.read_curated(spark, lake), run_sql(spec_sql, medium_data))


def test_strict_cleansing_also_rejects_implausible_versions(spark):
    versions = [
        make_raw_order("A", order_amount=1.0, time_picked=at(-1), restaurant_lon=-61.0),
        make_raw_order("A", order_amount=2.0, restaurant_lon=NAN),
        make_raw_order("A", order_amount=3.0),
    ]
    raw_df = make_df(spark, schemas.RAW_ORDER, versions)
    assert to_sorted_tuples(cleanse(raw_df), "order_amount") == [(1.0,)]
    assert to_sorted_tuples(cleanse(raw_df, strict=True), "order_amount") == [(3.0,)]
    rejected = to_sorted_tuples(
        get_rejected_rows(raw_df, strict=True), "order_amount", "reasons"
    )
    assert rejected == [(1.0, "time_order,distance_range"), (2.0, "missing_required")]


def test_repair_flipped_signs_is_idempotent(spark):
    orders_df = curated(
        spark,
        make_raw_order("flipped", restaurant_lat=-4.0, restaurant_lon=-61.0),
        make_raw_order("lost", restaurant_lat=0.0, restaurant_lon=0.0),
        make_raw_order("sound"),
    )
    repaired_df = repair_flipped_signs(orders_df)
    repairs = to_sorted_tuples(repaired_df, "order_id", "repair")
    assert repairs == [("flipped", "both"), ("lost", "none"), ("sound", None)]
    first_pass_df = repaired_df.select(orders_df.columns)
    assert_same_table(
        repair_flipped_signs(first_pass_df).select(orders_df.columns), first_pass_df
    )
