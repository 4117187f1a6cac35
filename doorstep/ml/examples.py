"""Build labeled examples for the models and split them into training and test sets."""

import logging
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from doorstep.functions.numbers import is_number
from doorstep.rules import MAX_MODEL_DISTANCE_KM, ORDER_TYPES
from doorstep.sources.scratch import materialize
from doorstep.warehouse.star import StarSchema

log = logging.getLogger(__name__)

SEED = 42
NUMERIC_FEATURES = ("distance_km", "driver_age", "driver_rating")
CATEGORICAL_FEATURES = ("vehicle_type",)
LABEL = "delivery_time_min"

# Hold out one in every N orders for the test set.
_HOLDOUT_MODULUS = 5


def has_features() -> Column:
    """Check that none of the four features is null or NaN."""
    conditions = [
        *map(is_number, NUMERIC_FEATURES),
        *map(F.isnotnull, CATEGORICAL_FEATURES),
    ]
    return reduce(operator.and_, conditions)


def is_within_distance_cutoff() -> Column:
    return F.col("distance_km") <= MAX_MODEL_DISTANCE_KM


def is_test() -> Column:
    return F.col("split") == "test"


def with_split(examples: DataFrame) -> DataFrame:
    """Add a ``split`` column: ``test`` for 20% of orders and ``train`` for the rest.

    The split depends only on a hash of the order id, so it is stable across models and runs, and
    no order appears in both sets.
    """
    digest = F.md5(F.concat(F.lit(f"{SEED}:"), F.coalesce("order_id", F.lit(""))))
    order_hash = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    split = F.when(order_hash % _HOLDOUT_MODULUS == 0, "test").otherwise("train")
    return examples.withColumn("split", split)


def build_star_examples(star: StarSchema) -> DataFrame:
    """Join order facts to drivers, keeping complete, labeled rows within the distance cutoff."""
    return _filter_and_split(_facts_with_drivers(star))


def materialize_examples(star: StarSchema, cut_outliers: bool = True) -> DataFrame:
    """Materialize the examples for reuse and log the row count after each filter."""
    observation = Observation()
    candidates = _facts_with_drivers(star).observe(observation, *_funnel_counts())
    examples = materialize(_filter_and_split(candidates, cut_outliers), "examples")
    log.info("examples: %s", observation.get)
    return examples


def example_funnel(star: StarSchema) -> DataFrame:
    """Return one row of counts after the driver join, completeness filter and distance cutoff."""
    return _facts_with_drivers(star).agg(*_funnel_counts())


def build_curated_examples(curated: DataFrame) -> DataFrame:
    """Build examples from curated lake data, including the order type as ``order_kind``.

    The order type is not available in the star schema.
    """
    order_type = F.col("order_type")
    examples = curated.filter(
        has_features() & is_within_distance_cutoff() & order_type.isNotNull()
    ).select(
        "order_id",
        *NUMERIC_FEATURES,
        "vehicle_type",
        order_type,
        F.when(order_type.isin(*ORDER_TYPES), order_type)
        .otherwise("other")
        .alias("order_kind"),
        LABEL,
    )
    return with_split(examples)


def _facts_with_drivers(star: StarSchema) -> DataFrame:
    return star.fact_order.join(star.dim_driver, "driver_key").select(
        "order_id", *NUMERIC_FEATURES, "vehicle_type", LABEL, "is_late"
    )


def _filter_and_split(candidates: DataFrame, cut_outliers: bool = True) -> DataFrame:
    complete = candidates.filter(_is_complete())
    return with_split(
        complete.filter(is_within_distance_cutoff()) if cut_outliers else complete
    )


def _funnel_counts() -> list[Column]:
    return [
        F.count("*").alias("rows_read"),
        F.count_if(_is_complete()).alias("complete_rows"),
        F.count_if(_is_complete() & is_within_distance_cutoff()).alias(
            "rows_within_cut"
        ),
    ]


def _is_complete() -> Column:
    return has_features() & is_number(LABEL)
