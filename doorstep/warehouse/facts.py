"""Convert between orders and facts by mapping natural keys to surrogate keys and back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.operators.joins import join_skewed_lookup, union_all
from doorstep.warehouse.intake import without_nan
from doorstep.warehouse.star import DIMENSIONS, RESTAURANT, Dimension, StarSchema

NATURAL_KEYS = [name for dimension in DIMENSIONS for name in dimension.natural_key]
SURROGATE_KEYS = [dimension.key for dimension in DIMENSIONS]


def with_surrogate_keys(orders: DataFrame, star: StarSchema) -> DataFrame:
    """Add the four surrogate keys, which are null where no dimension row matches.

    If a dimension has duplicate natural keys, use the largest surrogate key to avoid join fan-out.
    """
    for dimension in DIMENSIONS:
        grouped_members = star.members(dimension).groupBy(*dimension.natural_key)
        key_lookup = grouped_members.agg(F.max(dimension.key).alias(dimension.key))
        orders = join_skewed_lookup(orders, key_lookup, dimension.natural_key)
    return orders


def lookup_surrogate_keys(orders: DataFrame, star: StarSchema) -> DataFrame:
    """Return each order's surrogate keys and the number of keys with no matching dimension row."""
    missing_count = sum(F.isnull(key).cast("int") for key in SURROGATE_KEYS)
    keyed_orders = with_surrogate_keys(orders, star)
    return keyed_orders.select(
        "order_id", *SURROGATE_KEYS, missing_count.alias("missing_keys")
    )


def to_facts(orders: DataFrame, star: StarSchema) -> DataFrame:
    """Build one fact per order. Evaluation fails if a non-null natural key has no dimension row."""
    validated_keys = {
        dimension.key: _required_key(dimension) for dimension in DIMENSIONS
    }
    return (
        with_surrogate_keys(orders, star)
        .withColumns(validated_keys)
        .select(schemas.FACT_ORDER.names)
    )


def join_facts_to_dimensions(star: StarSchema) -> DataFrame:
    """Left join the facts to all dimensions. Dimension columns are null for orphaned keys."""
    facts = without_nan(star.fact_order)
    for dimension in DIMENSIONS:
        members = star.members(dimension)
        if dimension is RESTAURANT:
            members = members.withColumnRenamed("city", "restaurant_city")
        facts = facts.join(members, dimension.key, "left")
    return facts


def with_load_action(
    facts_after: DataFrame, facts_before: DataFrame, detect_unchanged: bool = False
) -> DataFrame:
    """Add an ``action`` column to ``facts_after``, where ``loaded`` flags the rows a load wrote.

    The action is ``kept``, ``inserted`` or ``updated``. With ``detect_unchanged``, a fact that
    replaced exactly one identical row is ``unchanged``.
    """
    previous_facts = facts_before.groupBy("order_id").agg(
        F.count("*").alias("copies"), F.first(_fact_struct()).alias("earlier")
    )
    action = F.when(F.isnull("copies"), "inserted")
    if detect_unchanged:
        is_unchanged = (F.col("copies") == 1) & (F.col("earlier") == _fact_struct())
        action = action.when(is_unchanged, "unchanged")
    loaded_facts = facts_after.filter("loaded").join(previous_facts, "order_id", "left")
    labeled_dfs = [
        loaded_facts.withColumn("action", action.otherwise("updated")),
        facts_after.filter("NOT loaded").withColumn("action", F.lit("kept")),
    ]
    return union_all(labeled_dfs).select(*schemas.FACT_ORDER.names, "action")


def _fact_struct() -> Column:
    return F.struct(*schemas.FACT_ORDER.names)


def _required_key(dimension: Dimension) -> Column:
    is_unmatched = F.col(dimension.key).isNull()
    for name in dimension.natural_key:
        is_unmatched &= F.col(name).isNotNull()
    error_message = F.concat(
        F.lit(f"no row in {dimension.table} for order "), F.col("order_id")
    )
    return F.when(is_unmatched, F.raise_error(error_message)).otherwise(
        F.col(dimension.key)
    )
