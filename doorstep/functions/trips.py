"""Delivery measures shared by the batch and streaming paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep import rules, schemas
from doorstep.functions.geo import great_circle_km
from doorstep.functions.times import minutes_between


def trip_distance_km() -> Column:
    """Return the great-circle distance from the restaurant to the delivery location."""
    return great_circle_km(*map(F.col, schemas.COORDINATES.names))


def trip_measures() -> dict[str, Column]:
    """Derive distance, durations and the late flag from a row's coordinates and timestamps."""
    delivery_minutes = minutes_between("time_picked", "time_delivered")
    return {
        "distance_km": trip_distance_km(),
        "prep_time_min": minutes_between("time_ordered", "time_picked"),
        "delivery_time_min": delivery_minutes,
        "is_late": delivery_minutes > rules.LATE_THRESHOLD_MINUTES,
    }


def rule_of_thumb_minutes(distance_km: Column) -> Column:
    """Estimate delivery minutes as non-negative travel time at city speed plus handover time."""
    travel_minutes = F.greatest(distance_km, F.lit(0.0)) / rules.CITY_SPEED_KMH * 60
    return F.when(distance_km.isNotNull(), travel_minutes + rules.HANDOVER_MINUTES)
