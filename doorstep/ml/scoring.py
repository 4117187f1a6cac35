"""Predict delivery times with a saved model, for a batch of orders or a stream of pick-ups."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorstep import schemas
from doorstep.events.codec import parse_events_with_status
from doorstep.functions.trips import rule_of_thumb_minutes, trip_distance_km
from doorstep.ml.eta import ModelFolder, predict
from doorstep.ml.examples import LABEL, has_features, is_within_distance_cutoff
from doorstep.ml.metrics import PREDICTION_COL
from doorstep.operators.ranking import first_per_group
from doorstep.rules import ETA_RELATIVE_TOLERANCE
from doorstep.sources.parquet import read_parquet, write_parquet
from doorstep.sources.scratch import materialize
from doorstep.streaming.subscription import Subscription

log = logging.getLogger(__name__)

LIVE_PREDICTION = schemas.schema(
    msg_offset=schemas.LONG,
    order_id=schemas.TEXT,
    driver_id=schemas.TEXT,
    time_picked=schemas.TIMESTAMP,
    distance_km=schemas.DOUBLE,
    scorable=schemas.BOOLEAN,
    predicted_min=schemas.DOUBLE,
)


def is_scorable() -> Column:
    """Check that a trip has all features and is within the distance cutoff used in training."""
    return has_features() & is_within_distance_cutoff()


def score(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``scorable`` and ``predicted_min``."""
    return predict(
        model, trips.withColumn("scorable", is_scorable()), where=F.col("scorable")
    )


def score_by_rule(trips: DataFrame) -> DataFrame:
    """Add the rule of thumb's ``expected_min``, which needs no model and no driver attributes."""
    expected = rule_of_thumb_minutes(F.col("distance_km"))
    within_tolerance = (
        F.abs(F.col(LABEL) - expected) <= ETA_RELATIVE_TOLERANCE * expected
    )
    return trips.withColumns(
        {"expected_min": expected, "as_expected": within_tolerance}
    )


def run_batch_scoring(
    folder: ModelFolder, curated: DataFrame, output_dir: str
) -> DataFrame:
    """Write the orders' actual and predicted minutes to ``output_dir/scores``, and return them."""
    path = f"{output_dir}/scores"
    scored = score(folder.load(), curated).select(
        "order_id", "distance_km", LABEL, "scorable", PREDICTION_COL
    )
    row_count = write_parquet(scored, path, "overwrite")
    log.info("scored %d orders into %s", row_count, path)
    return read_parquet(curated.sparkSession, scored.schema, path)


def start_live_scoring(
    subscription: Subscription, folder: ModelFolder, drivers: DataFrame, path: str
) -> StreamingQuery:
    """Append one prediction per pick-up message, using its coordinates and the driver dimension."""
    model = folder.load()
    latest_drivers = first_per_group(drivers, ["driver_id"], [F.desc("driver_key")])
    pick_ups = parse_events_with_status(subscription.messages(), "picked")
    trips = pick_ups.join(
        materialize(latest_drivers, "drivers"), "driver_id", "left"
    ).withColumns(
        {"time_picked": F.col("event_time"), "distance_km": trip_distance_km()}
    )
    predictions = score(model, trips).select(LIVE_PREDICTION.names)
    return subscription.append_to_folder("live_scoring", predictions, path)
