"""Repair restaurant coordinates that arrived with a flipped sign.

Such coordinates are in range, so they pass cleansing and then show up as trips of thousands of
kilometres in every data mart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.geo import great_circle_km, restaurant_id_at
from doorstep.rules import IMPLAUSIBLE_DISTANCE_KM

# (latitude, longitude) multipliers for each repair, in priority order.
_SIGN_FLIPS = {"lat": (-1, 1), "lon": (1, -1), "both": (-1, -1)}


def repair_flipped_signs(curated: DataFrame) -> DataFrame:
    """Correct the restaurant and distance columns where a sign flip makes the trip plausible.

    Returns all orders, adding ``old_distance_km`` and ``repair``. The latter is the name of the
    applied flip, ``none`` if no flip gives a plausible distance, or null if no repair was needed.
    """
    needs_repair = F.col("distance_km") > IMPLAUSIBLE_DISTANCE_KM
    nearest_candidate = F.least(
        *[
            _build_repair_candidate(priority, name)
            for priority, name in enumerate(_SIGN_FLIPS)
        ]
    )
    best = F.col("best")
    is_repairable = best["distance_km"] <= IMPLAUSIBLE_DISTANCE_KM
    corrections = {
        "restaurant_id": restaurant_id_at(best["lat"], best["lon"]),
        "restaurant_lat": best["lat"],
        "restaurant_lon": best["lon"],
        "distance_km": best["distance_km"],
    }
    columns = {
        name: F.when(is_repairable, value).otherwise(F.col(name))
        for name, value in corrections.items()
    }
    columns["old_distance_km"] = F.col("distance_km")
    columns["repair"] = F.when(is_repairable, best["repair"]).when(needs_repair, "none")
    return (
        curated.withColumn("best", F.when(needs_repair, nearest_candidate))
        .withColumns(columns)
        .drop("best")
    )


def _build_repair_candidate(priority: int, name: str) -> Column:
    lat_factor, lon_factor = _SIGN_FLIPS[name]
    lat = F.col("restaurant_lat") * lat_factor
    lon = F.col("restaurant_lon") * lon_factor
    distance = great_circle_km(lat, lon, F.col("delivery_lat"), F.col("delivery_lon"))
    return F.struct(
        distance.alias("distance_km"),
        F.lit(priority).alias("preference"),
        F.lit(name).alias("repair"),
        lat.alias("lat"),
        lon.alias("lon"),
    )
