"""Cluster drop-off points into delivery zones, using k-means on latitude and longitude in degrees.

A single k-means run often gets stuck in a local optimum, with two towns sharing a zone while
another is split in two. To avoid this, points are grouped into many microclusters, then merged.
"""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.ml.examples import SEED, is_within_distance_cutoff
from doorstep.ml.training import repartition_deterministically
from doorstep.sources.parquet import write_parquet
from doorstep.sources.scratch import materialize, materialize_with_count

Centre = tuple[float, float]

NUM_ZONES = 24

_POINT_COLUMNS = ["delivery_lat", "delivery_lon"]
_MICROCLUSTERS_PER_ZONE = 8
# Converged once moving the centres to their zone means would reduce cost by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_REFINEMENTS = 100


def fit_zones(curated: DataFrame, output: str, zones: int = NUM_ZONES) -> DataFrame:
    """Assign zones to orders within the distance cutoff, and save the centres to ``output/centres``."""
    valid_orders = curated.filter(is_within_distance_cutoff())
    drop_offs = materialize(
        valid_orders.select("order_id", *_POINT_COLUMNS), "drop-offs"
    )
    centres = find_centres(drop_offs, zones)
    centres_df = curated.sparkSession.range(1).select(F.inline(_zone_array(centres)))
    write_parquet(centres_df, f"{output}/centres", "overwrite")
    return assign_zones(drop_offs, centres)


def assign_zones(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the nearest centre's ``zone_no`` (1-based), ``centre_lat`` and ``centre_lon``."""
    sq_dists = F.array(
        [_squared_distance(*map(F.lit, centre)) for centre in centres]
    ).cast("array<double>")
    nearest = F.get(
        _zone_array(centres),
        F.array_position(sq_dists, F.array_min(sq_dists)).cast("int") - 1,
    )
    return points.withColumn("zone", nearest).select(*points.columns, "zone.*")


def find_centres(drop_offs: DataFrame, zones: int) -> list[Centre]:
    """Return centres for ``zones`` non-empty clusters, or the distinct points if at most that many.

    Duplicate points are aggregated into one weighted point, so a frequent address takes one row.
    """
    points, point_count = materialize_with_count(
        drop_offs.groupBy(_POINT_COLUMNS).count(), "points"
    )
    if point_count <= zones:
        return sorted(map(tuple, points.select(_POINT_COLUMNS).collect()))

    microclusters = _build_microclusters(
        repartition_deterministically(points, point_count, _POINT_COLUMNS),
        zones * _MICROCLUSTERS_PER_ZONE,
    )
    return _refine_centres(points, _merge_microclusters(microclusters, zones), zones)


def _build_microclusters(points: DataFrame, max_clusters: int) -> dict[Centre, int]:
    """Build up to ``max_clusters`` microclusters and return the order count for each centre."""
    vectors = VectorAssembler(inputCols=_POINT_COLUMNS, outputCol="features").transform(
        points
    )
    model = KMeans(
        k=max_clusters, weightCol="count", initSteps=3, maxIter=1, seed=SEED
    ).fit(vectors)
    clusters = (
        model.transform(vectors)
        .groupBy("prediction")
        .agg(_weighted_centroid(), F.sum("count"))
    )
    return {
        _round_centre(*mean): order_count
        for _cluster_id, mean, order_count in clusters.collect()
    }


def _merge_microclusters(clusters: dict[Centre, int], zones: int) -> list[Centre]:
    """Repeatedly merge the two clusters that add the least squared distance (Ward's method)."""
    clusters = dict(clusters)
    while len(clusters) > zones:
        centres = sorted(clusters)
        coords = np.array(centres)
        inv_weights = 1 / np.array([clusters[centre] for centre in centres])
        costs = ((coords[:, None] - coords) ** 2).sum(axis=2) / (
            inv_weights[:, None] + inv_weights
        )
        np.fill_diagonal(costs, np.inf)
        pair = [
            centres[index] for index in np.unravel_index(costs.argmin(), costs.shape)
        ]
        weights = [clusters.pop(centre) for centre in pair]
        clusters[_round_centre(*np.average(pair, axis=0, weights=weights).tolist())] = (
            sum(weights)
        )
    return sorted(clusters)


def _refine_centres(
    points: DataFrame, centres: list[Centre], zones: int
) -> list[Centre]:
    """Run Lloyd's algorithm until no zone is empty and the centres have converged."""
    weight = F.col("count")
    sq_dist = _squared_distance(F.col("centre_lat"), F.col("centre_lon"))
    for _ in range(_MAX_REFINEMENTS):
        centres = sorted(centres)
        zone_stats = (
            assign_zones(points, centres)
            .groupBy("centre_lat", "centre_lon")
            .agg(
                F.sum(weight).alias("weight"),
                F.sum(sq_dist * weight).alias("cost"),
                _weighted_centroid().alias("mean"),
                F.max(F.array(sq_dist, *_POINT_COLUMNS)).alias("farthest"),
            )
            .collect()
        )
        if len(zone_stats) < zones:
            # Reseed each empty zone with a point that is far from its assigned centre.
            farthest_points = sorted(
                (zone.farthest for zone in zone_stats if zone.cost > 0), reverse=True
            )
            centres = [(zone.centre_lat, zone.centre_lon) for zone in zone_stats]
            centres += [
                (lat, lon)
                for _sq_dist, lat, lon in farthest_points[: zones - len(zone_stats)]
            ]
            continue
        cost_reduction = sum(
            zone.weight * math.dist(zone.mean, (zone.centre_lat, zone.centre_lon)) ** 2
            for zone in zone_stats
        )
        if cost_reduction <= _CONVERGENCE_TOLERANCE * sum(
            zone.cost for zone in zone_stats
        ):
            return centres
        centres = [_round_centre(*zone.mean) for zone in zone_stats]
    raise RuntimeError(
        f"the zones have not settled after {_MAX_REFINEMENTS} refinements"
    )


def _round_centre(lat: float, lon: float) -> Centre:
    """Round a centre to remove floating-point noise that depends on task completion order."""
    return round(lat, 9), round(lon, 9)


def _weighted_centroid() -> Column:
    return F.array(
        [
            F.sum(F.col(axis) * F.col("count")) / F.sum("count")
            for axis in _POINT_COLUMNS
        ]
    )


def _squared_distance(lat: Column, lon: Column) -> Column:
    return (F.col("delivery_lat") - lat) ** 2 + (F.col("delivery_lon") - lon) ** 2


def _zone_array(centres: list[Centre]) -> Column:
    zones = [
        F.struct(*map(F.lit, (zone_no, *centre)))
        for zone_no, centre in enumerate(centres, 1)
    ]
    return F.array(zones).cast(
        "array<struct<zone_no int, centre_lat double, centre_lon double>>"
    )
