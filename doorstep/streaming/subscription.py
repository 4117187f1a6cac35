"""Topic subscriptions for streaming jobs: starting position, checkpointing and triggers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Any, get_args
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorstep.functions.times import interval_text
from doorstep.session import MICROSECOND_PARQUET, session_settings
from doorstep.sources.files import Folder
from doorstep.sources.parquet import read_parquet, write_parquet
from doorstep.sources.scratch import scratch_folder, scratch_scope
from doorstep.sources.topic import StartingPosition, Topic

# Called with a micro-batch's rows and a batch name that is stable across replays.
BatchHandler = Callable[[DataFrame, str], object]
RunningJob = StreamingQuery | Sequence[StreamingQuery]

_STREAM_SETTINGS = {
    # State grows with the orders in flight, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoids a read before every write, at the cost of the state row count metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merges a hot key's session windows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    **MICROSECOND_PARQUET,
}


@dataclass(frozen=True)
class Subscription:
    spark: SparkSession
    topic: Topic
    # Location of saved progress and state. An existing checkpoint overrides ``starting_position``.
    checkpoint: str
    starting_position: StartingPosition = "latest"
    # If None, the job processes all available messages and then stops.
    trigger_interval: timedelta | None = timedelta(seconds=10)
    # Maximum amount by which ``received_at`` may decrease from one message to a later one.
    clock_skew: timedelta = timedelta(minutes=1)
    # Whether to run no-data micro-batches, which close windows and expire state.
    idle_batches: bool = True
    # Expected backlog size, used to spread the state over enough partitions.
    expected_messages: int = 0

    def __post_init__(self) -> None:
        if self.starting_position not in get_args(StartingPosition):
            raise ValueError(f"unknown starting position {self.starting_position!r}")

    def messages(self) -> DataFrame:
        return self.topic.stream(self.spark, self.starting_position, self.checkpoint)

    def checkpoint_of(self, job_name: str) -> str:
        return f"{self.checkpoint}/{job_name}"

    def append_to_folder(
        self, job_name: str, stream_df: DataFrame, path: str, *partition_by: str
    ) -> StreamingQuery:
        """Start appending a stream to a Parquet folder with exactly-once semantics."""
        writer = stream_df.writeStream.format("parquet").option("path", path)
        return self._start(job_name, writer.partitionBy(*partition_by))

    def for_each_batch(
        self,
        job_name: str,
        stream_df: DataFrame,
        output_mode: str,
        *handlers: BatchHandler,
    ) -> StreamingQuery:
        """Start passing each non-empty batch to all ``handlers``. A handler error fails the job.

        Each batch is materialized first, so stateful operators run once however often it is read,
        and handlers run in the application's session, where adaptive query execution is available.
        """
        # Batch IDs restart with a new checkpoint, so batch names include a checkpoint ID.
        checkpoint_id = self.settled(job_name, "identity", uuid4().hex)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                path = scratch_folder(self.spark, "batch")
                if write_parquet(batch_df, path):
                    materialized_df = read_parquet(self.spark, batch_df.schema, path)
                    for handler in handlers:
                        handler(materialized_df, f"{checkpoint_id}/{batch_id}")

        return self._start(
            job_name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def settled(self, job_name: str, name: str, initial_value: Any) -> Any:
        """Return a value stored in the job's checkpoint, writing ``initial_value`` on first use."""
        folder = Folder(self.spark, self.checkpoint_of(job_name))
        filename = f"{name}.json"
        if not folder.exists(filename):
            folder.create_json(filename, initial_value)
        return folder.read_json(filename)

    def _start(self, job_name: str, writer: DataStreamWriter) -> StreamingQuery:
        if self.trigger_interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval_text(self.trigger_interval))
        no_data_settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.idle_batches
            ).lower()
        }
        with session_settings(self.spark, _STREAM_SETTINGS | no_data_settings):
            return writer.option(
                "checkpointLocation", self.checkpoint_of(job_name)
            ).start()


@contextmanager
def running(started: RunningJob) -> Iterator[Sequence[StreamingQuery]]:
    """Yield a job's queries and stop them all when the ``with`` block exits."""
    queries = [started] if isinstance(started, StreamingQuery) else started
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_all(started: RunningJob) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise."""
    with running(started) as queries:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
