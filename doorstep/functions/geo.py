"""Distances and keys derived from coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.numbers import is_finite, nan_to_null
from doorstep.rules import EARTH_RADIUS_KM

MAX_LATITUDE = 90
MAX_LONGITUDE = 180


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that a point is in range, bounds inclusive. NaN is invalid; nulls propagate."""
    return lat.between(-MAX_LATITUDE, MAX_LATITUDE) & lon.between(
        -MAX_LONGITUDE, MAX_LONGITUDE
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in km, or null if a coordinate is null or not finite."""
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    hav_angle = _haversine(to_lat - from_lat) + cos_lat_product * _haversine(
        to_lon - from_lon
    )
    # Rounding can push the value just outside [0, 1], for instance between antipodes.
    clamped = F.least(F.greatest(hav_angle, F.lit(0.0)), F.lit(1.0))
    all_finite = is_finite(from_lat + from_lon + to_lat + to_lon)
    return F.when(all_finite, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)))


def restaurant_id_at(lat: Column, lon: Column) -> Column:
    """Return the id of a point's 0.01-degree grid cell, e.g. ``REST_10p77_m106p70``.

    ``format_number`` rounds the exact binary value, ties to even. A missing coordinate is
    formatted as ``nan``.
    """

    def format_coordinate(degrees: Column) -> Column:
        formatted = F.call_function(
            "format_number", nan_to_null(degrees), F.lit("0.00")
        )
        return F.coalesce(F.translate(formatted, ".-", "pm"), F.lit("nan"))

    return F.concat_ws(
        "_", F.lit("REST"), format_coordinate(lat), format_coordinate(lon)
    )
