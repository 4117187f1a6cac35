"""Batch queries over the retained lifecycle messages in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.events import jobs
from doorstep.events.codec import (
    EVENT_COLUMNS,
    decode,
    is_well_formed,
    parse_valid_events,
)
from doorstep.events.conformance import build_status_sequences
from doorstep.events.durations import compute_stage_durations
from doorstep.events.reconcile import reconcile
from doorstep.events.timing import compute_arrival_lags, estimate_timeout_losses
from doorstep.lake.sandbox import build_curated_orders
from doorstep.sources.datasets import read_messages
from doorstep.sources.scratch import scratch_folder
from doorstep.sources.topic import OffsetSpan

_RANGES_PER_CORE = 8


def events_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into a typed event with ``is_object`` and ``usable`` flags."""
    events = decode(read_messages(spark, data_dir))
    return events.select("msg_offset", "is_object", "usable", *EVENT_COLUMNS)


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's statuses in arrival order, and whether they follow the lifecycle."""
    messages = read_messages(spark, data_dir)
    range_count = spark.sparkContext.defaultParallelism * _RANGES_PER_CORE
    offset_range = OffsetSpan.of(messages).ranges(range_count)
    return build_status_sequences(
        decode(messages).filter(is_well_formed()), offset_range
    )


def event_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed messages and complete, incomplete and invalid orders in a one-row report."""
    return jobs.check_topic(
        read_messages(spark, data_dir), scratch_folder(spark, "check")
    )


def stitch_orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all completed orders from the topic in one batch, partitioned by date and city."""
    return jobs.backfill_orders(
        read_messages(spark, data_dir), scratch_folder(spark, "backfill")
    )


def orders_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each curated order as four lifecycle messages and read them back."""
    return jobs.republish_orders(
        build_curated_orders(spark, data_dir), scratch_folder(spark, "replay")
    )


def stream_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topic and curated orders as matching, mismatched or missing from one side."""
    return reconcile(
        read_messages(spark, data_dir), build_curated_orders(spark, data_dir)
    )


def lifecycle_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and durations for each status transition, per city."""
    return compute_stage_durations(parse_valid_events(read_messages(spark, data_dir)))


def topic_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per status that arrive on time, late, too late or before their event time."""
    return compute_arrival_lags(parse_valid_events(read_messages(spark, data_dir)))


def idle_timeout_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the completed orders lost at each idle timeout, from 15 minutes to one day."""
    return estimate_timeout_losses(parse_valid_events(read_messages(spark, data_dir)))
