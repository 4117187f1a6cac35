"""A side output for messages that are already behind the watermark when they are read."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep import schemas
from doorstep.functions.times import microseconds
from doorstep.operators.joins import union_all
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.subscription import BatchHandler, Subscription


class LateArrivingMessages:
    """Captures messages at least ``clock_skew`` behind the latest ``received_at`` of prior batches.

    Spark silently drops such rows if their window has closed. All of them are stored here,
    unmodified, so that they can be inspected and backfilled.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, schemas.MESSAGE)

    def read(self) -> DataFrame:
        return self._table.read()

    def count(self) -> int:
        return self._table.version.notes.get("messages", 0)

    def start_beside(
        self,
        subscription: Subscription,
        job_name: str,
        messages: DataFrame,
        windows: DataFrame,
        window_handler: BatchHandler,
    ) -> StreamingQuery:
        """Start sending closed ``windows`` to ``window_handler`` and capturing late ``messages``.

        Both run in one query, so late-data detection sees the same batches that advance the watermark.
        """
        streams = {"message": messages, "window": windows}
        combined = union_all(
            df.select(F.struct("*").alias(name)) for name, df in streams.items()
        )

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            batch_messages, closed_windows = (
                batch_df.dropna(subset=name).select(f"{name}.*") for name in streams
            )
            self._set_aside(batch_messages, subscription.clock_skew, batch_id)
            if not closed_windows.isEmpty():
                window_handler(closed_windows, batch_id)

        return subscription.for_each_batch(job_name, combined, "append", process_batch)

    def _set_aside(
        self, messages: DataFrame, clock_skew: timedelta, batch_id: str
    ) -> None:
        received_micros = F.unix_micros("received_at")
        clock = F.lit(self._table.version.notes.get("clock")).cast("long")
        is_late = received_micros <= clock - microseconds(clock_skew)
        late_count, new_clock = messages.agg(
            F.count_if(is_late), F.greatest(F.max(received_micros), clock)
        ).first()
        total_late_count = self.count() + late_count
        self._table.append(
            messages.filter(is_late),
            batch_id,
            clock=new_clock,
            messages=total_late_count,
        )
