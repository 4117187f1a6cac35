"""Attribute delivery time that distance doesn't explain to restaurants and drivers.

A simple mean would confound a restaurant's effect with those of the drivers who serve it, so both
sets of effects are fitted jointly by alternating ridge regression.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.numbers import is_finite
from doorstep.functions.trips import rule_of_thumb_minutes
from doorstep.operators.joins import join_skewed_lookup, union_all
from doorstep.rules import MAX_MODEL_DISTANCE_KM
from doorstep.sources.scratch import materialize
from doorstep.warehouse.star import DRIVER, RESTAURANT, Dimension, StarSchema

# Materialize the effects at this interval to truncate the lineage and keep recovery cheap.
_ITERATIONS_PER_PLAN = 3


def fit_delay_effects(
    star: StarSchema, iterations: int = 10, shrinkage: float = 10
) -> DataFrame:
    """Estimate each restaurant's and driver's effect on delivery time, in minutes.

    ``shrinkage`` is the regularization strength. It acts like that many extra zero-delay orders,
    pulling the effects of restaurants and drivers with few orders towards zero.
    """
    pair_stats = _aggregate_restaurant_driver_pairs(star)

    def refit(
        dimension: Dimension, other_dimension: Dimension, other_effects: DataFrame
    ) -> DataFrame:
        lookup_df = other_effects.select(other_dimension.key, "effect")
        return _solve_effects(
            dimension,
            join_skewed_lookup(pair_stats, lookup_df, [other_dimension.key]),
            shrinkage,
        )

    restaurant_effects = _solve_effects(
        RESTAURANT, pair_stats.withColumn("effect", F.lit(0.0)), shrinkage
    )
    for remaining_iterations in reversed(range(iterations - 1)):
        restaurant_effects = refit(
            RESTAURANT, DRIVER, refit(DRIVER, RESTAURANT, restaurant_effects)
        )
        if remaining_iterations % _ITERATIONS_PER_PLAN == 0:
            restaurant_effects = materialize(restaurant_effects, "effects")
    driver_effects = refit(DRIVER, RESTAURANT, restaurant_effects)

    return union_all(
        effects.join(star.members(dimension), dimension.key).select(
            F.lit(dimension.name).alias("kind"),
            F.col(*dimension.natural_key).alias("member_id"),
            "order_count",
            F.col("effect").alias("effect_min"),
        )
        for dimension, effects in (
            (RESTAURANT, restaurant_effects),
            (DRIVER, driver_effects),
        )
    )


def _aggregate_restaurant_driver_pairs(star: StarSchema) -> DataFrame:
    """Return the order count and sum of mean-centred residuals per restaurant-driver pair.

    These are sufficient statistics for the fit, so the fact table is scanned only once.
    """
    km = F.col("distance_km")
    minutes = F.col("delivery_time_min")
    residual = minutes - rule_of_thumb_minutes(km)
    pair_stats = materialize(
        star.fact_order.filter(
            km.between(0, MAX_MODEL_DISTANCE_KM) & is_finite(minutes)
        )
        .groupBy(RESTAURANT.key, DRIVER.key)
        .agg(F.count("*").alias("orders"), F.sum(residual).alias("excess"))
        .join(star.dim_restaurant, RESTAURANT.key, "left_semi")
        .join(star.dim_driver, DRIVER.key, "left_semi"),
        "pairings",
    )
    mean_residual = pair_stats.agg(F.sum("excess") / F.sum("orders")).first()[0] or 0.0
    return pair_stats.withColumn(
        "excess", F.col("excess") - F.col("orders") * mean_residual
    )


def _solve_effects(
    dimension: Dimension, pair_stats: DataFrame, shrinkage: float
) -> DataFrame:
    """Solve for one dimension's effects, holding the other's (the ``effect`` column) fixed."""
    residual_sum = F.sum(F.col("excess") - F.col("orders") * F.col("effect"))
    return pair_stats.groupBy(dimension.key).agg(
        F.sum("orders").alias("order_count"),
        (residual_sum / (F.sum("orders") + shrinkage)).alias("effect"),
    )
