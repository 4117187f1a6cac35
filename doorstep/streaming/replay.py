"""Run a streaming job over retained messages, for backfills or for testing on historical data.

A job whose result doesn't depend on message order can use :func:`catch_up` to read the topic's
files in place. For other jobs, :class:`TopicReplay` rewrites the messages into batches by offset.
"""

import math
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.functions.times import microseconds
from doorstep.operators.joins import union_all
from doorstep.sources.files import Folder
from doorstep.sources.parquet import write_parquet
from doorstep.sources.scratch import scratch_folder
from doorstep.sources.topic import FolderTopic, OffsetSpan, StartingPosition
from doorstep.streaming.subscription import RunningJob, Subscription, await_all, running

StartJob = Callable[[Subscription], RunningJob]

# A backlog is split into at least this many batches, or more if they would exceed the size limits.
MIN_BATCHES = 2
BYTES_PER_CORE_AND_BATCH = 128 * 2**20
MESSAGES_PER_CORE_AND_BATCH = 2_000_000

# Longer than any window or session stays open.
_FINAL_WATERMARK_ADVANCE = timedelta(days=2)


def catch_up(spark: SparkSession, topic: FolderTopic, start_job: StartJob) -> None:
    """Run a job over all of a topic's files in size-limited micro-batches."""
    _files, total_bytes = Folder(spark, topic.path).size()
    cores = spark.sparkContext.defaultParallelism
    batch_bytes = min(cores * BYTES_PER_CORE_AND_BATCH, total_bytes // MIN_BATCHES + 1)
    subscription = Subscription(
        spark,
        replace(topic, max_batch_bytes=batch_bytes),
        scratch_folder(spark, "checkpoint"),
        "earliest",
        trigger_interval=None,
        expected_messages=topic.read(spark).count(),
    )
    await_all(start_job(subscription))


class TopicReplay:
    """Replays messages through an isolated topic and checkpoint in scratch space."""

    def __init__(
        self,
        spark: SparkSession,
        starting_position: StartingPosition = "earliest",
        expected_messages: int = 0,
    ):
        """The first run fixes state partitioning, so size ``expected_messages`` for all runs."""
        self._folder = Folder(spark, scratch_folder(spark, "replay"))
        self._topic = FolderTopic(self._folder.path_of("topic"))
        Folder(spark, self._topic.path).create()
        self.subscription = Subscription(
            spark,
            self._topic,
            self._folder.path_of("checkpoint"),
            starting_position,
            trigger_interval=timedelta(0),
            idle_batches=False,
            expected_messages=expected_messages,
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the topic while no job is running."""
        write_parquet(
            messages.select(schemas.MESSAGE.names), self._topic.path, "append"
        )

    def run(
        self, messages: DataFrame, start_job: StartJob, min_batches: int = MIN_BATCHES
    ) -> None:
        """Start the job, replay ``messages`` in batches by offset, then stop the job.

        Subsequent calls resume from the checkpoint.
        """
        offset_span = OffsetSpan.of(messages)
        if offset_span.messages > self.subscription.expected_messages:
            self.subscription = replace(
                self.subscription, expected_messages=offset_span.messages
            )
        batch_count = self._batch_count(offset_span.messages, min_batches)
        self._feed(
            messages.withColumn("batch", offset_span.ranges(batch_count)),
            batch_count,
            start_job,
        )

    def run_until_closed(self, messages: DataFrame, start_job: StartJob) -> None:
        """Like :meth:`run`, but advance the job's watermark at the end to flush open windows.

        Batches are split by broker timestamp. This matches offset order, except that a message with
        an out-of-order timestamp is replayed at that time, so it neither is late nor makes others late.
        """
        if not (message_count := messages.count()):
            return
        arrival_micros = F.unix_micros("received_at")
        batch_count = self._batch_count(message_count, MIN_BATCHES)
        quantiles = [(i + 1) / batch_count for i in range(batch_count)]
        *bounds, max_arrival_micros = messages.agg(
            F.approx_percentile(arrival_micros, quantiles)
        ).first()[0]
        batch_index = F.size(
            F.filter(F.lit(bounds), lambda bound: bound < arrival_micros)
        )

        # Add two empty far-future messages: one advances the watermark, the next flushes the windows.
        flush_micros = max_arrival_micros + microseconds(_FINAL_WATERMARK_ADVANCE)
        flush_messages = messages.sparkSession.range(
            batch_count - 1, batch_count + 1, numPartitions=1
        ).select(
            F.col("id").alias("batch"),
            F.timestamp_micros(F.lit(flush_micros)).alias("received_at"),
        )
        self._feed(
            union_all([messages.withColumn("batch", batch_index), flush_messages]),
            batch_count + 1,
            start_job,
        )

    def _batch_count(self, messages: int, min_batches: int) -> int:
        cores = self.subscription.spark.sparkContext.defaultParallelism
        return max(
            min_batches, math.ceil(messages / (cores * MESSAGES_PER_CORE_AND_BATCH))
        )

    def _feed(
        self, batched_messages: DataFrame, batch_count: int, start_job: StartJob
    ) -> None:
        staging_dir = self._folder.new_name("waiting")
        write_parquet(
            batched_messages, self._folder.path_of(staging_dir), partition_by=["batch"]
        )
        with running(start_job(self.subscription)) as queries:
            for batch in range(batch_count):
                if self._folder.exists(f"{staging_dir}/batch={batch}"):
                    self._folder.move(
                        f"{staging_dir}/batch={batch}", f"topic/{staging_dir}-{batch}"
                    )
                for query in queries:
                    query.processAllAvailable()
