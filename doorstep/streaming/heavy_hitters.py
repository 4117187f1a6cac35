"""Heavy-hitter detection: finds the restaurants with the most events, using bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep import schemas
from doorstep.events.codec import parse_valid_events
from doorstep.sources.scratch import materialize_with_count
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.subscription import Subscription

_COUNTER_SCHEMA = schemas.schema(
    restaurant_id=schemas.TEXT, estimated_events=schemas.LONG
)


class BusiestRestaurants:
    """A mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", PODS 2012).

    With ``k`` counters it never overestimates, and underestimates by at most ``N / (k + 1)``.
    The summary keeps ``4 / min_share`` counters, so it reports every restaurant with at least
    ``min_share`` of all events, and none with less than three quarters of that.
    """

    def __init__(self, spark: SparkSession, path: str, min_share: float = 0.001):
        self._table = VersionedTable(spark, path, _COUNTER_SCHEMA)
        self._counters = math.ceil(4 / min_share)
        self._reported_share = min_share - 1 / self._counters

    def read(self) -> DataFrame:
        total_events = self._total_events()
        heavy_hitters = self._table.read().filter(
            F.col("estimated_events") >= self._reported_share * total_events
        )
        return heavy_hitters.withColumn(
            "total_events", F.lit(total_events).cast("bigint")
        )

    def start(self, subscription: Subscription) -> StreamingQuery:
        events = (
            parse_valid_events(subscription.messages()).select("restaurant_id").dropna()
        )
        return subscription.for_each_batch(
            "busiest_restaurants", events, "append", self._merge
        )

    def _total_events(self) -> int:
        return self._table.version.notes.get("total_events", 0)

    def _merge(self, events: DataFrame, batch_id: str) -> None:
        """Add the batch to the counters, then subtract the (k + 1)th largest count from all of them."""
        count = F.col("estimated_events")
        merged = (
            self._table.read()
            .unionByName(events.withColumn("estimated_events", F.lit(1)))
            .groupBy("restaurant_id")
            .agg(F.sum(count).alias("estimated_events"))
        )
        top_counters, num_counters = materialize_with_count(
            merged.orderBy(count.desc()).limit(self._counters + 1), "counters"
        )
        decrement = (
            top_counters.agg(F.min(count)).first()[0]
            if num_counters > self._counters
            else 0
        )
        pruned = top_counters.withColumn("estimated_events", count - decrement).filter(
            count > 0
        )
        self._table.overwrite(
            pruned, batch_id, total_events=self._total_events() + events.count()
        )
