"""Streaming jobs that validate and deduplicate the topic for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep import schemas
from doorstep.events.codec import decode, rejection_reason, parse_valid_events
from doorstep.functions.text import empty_to_null
from doorstep.operators.ranking import first_per_group
from doorstep.sources.parquet import read_parquet
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.subscription import Subscription

_EVENT_KEY_SCHEMA = schemas.schema(
    order_id=schemas.TEXT, status=schemas.TEXT, event_time=schemas.TIMESTAMP
)
_QUARANTINED_SCHEMA = schemas.schema(
    msg_offset=schemas.LONG,
    reason=schemas.TEXT,
    missing_fields=schemas.TEXT,
    value=schemas.TEXT,
)
_VALIDATED_SCHEMA = schemas.schema(
    schemas.EVENT, _QUARANTINED_SCHEMA, outcome=schemas.TEXT
)
_FIRST_MESSAGE_SCHEMA = schemas.schema(
    schemas.schema(msg_offset=schemas.LONG), schemas.ORDER_PARTIES
)


class ValidatedMessages:
    """Routes valid events to ``outcome=accepted`` and other messages to ``outcome=quarantined``.

    The two folders are partitions of one sink and are committed together, so every message
    is written to exactly one of them, exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        """Return the accepted events."""
        return self._with_outcome("accepted").select(schemas.EVENT.names)

    def quarantined(self) -> DataFrame:
        """Return the rejected messages with their rejection reason and raw payload."""
        return self._with_outcome("quarantined").select(_QUARANTINED_SCHEMA.names)

    def start(self, subscription: Subscription) -> StreamingQuery:
        is_rejected = F.isnotnull("reason")
        validated = decode(subscription.messages()).withColumn(
            "reason", rejection_reason()
        )
        routed = validated.withColumns(
            {
                "missing_fields": empty_to_null(F.array_join("missing_fields", ",")),
                "value": F.when(is_rejected, F.col("value")),
                "outcome": F.when(is_rejected, "quarantined").otherwise("accepted"),
            }
        ).select(_VALIDATED_SCHEMA.names)
        return subscription.append_to_folder(
            "validation", routed, self._path, "outcome"
        )

    def _with_outcome(self, outcome: str) -> DataFrame:
        return read_parquet(self._spark, _VALIDATED_SCHEMA, self._path).filter(
            F.col("outcome") == outcome
        )


class DeduplicatedEvents:
    """Deduplicates lifecycle events, keeping the first message for each.

    Duplicates are detected however late they arrive, by a table lookup around their event time.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.schema(_EVENT_KEY_SCHEMA, _FIRST_MESSAGE_SCHEMA)
        self._table = VersionedTable(
            spark, path, schema, ["event_time", "order_id", "status"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def start(self, subscription: Subscription) -> StreamingQuery:
        events = parse_valid_events(subscription.messages()).select(
            self._table.schema.names
        )
        return subscription.for_each_batch(
            "deduplication", events, "append", self._append_new
        )

    def _append_new(self, events: DataFrame, batch_id: str) -> None:
        deduplicated = first_per_group(events, self._table.key, ["msg_offset"])
        existing = self._table.read(keys=events)
        self._table.append(
            deduplicated.join(existing, self._table.key, "left_anti"), batch_id
        )
