"""Single-linkage clustering of geographic points without a cross join.

Points are indexed in a 3D grid, which has no discontinuities at the poles or the antimeridian.
Cells are small enough that all their points are within the radius of each other, so each cell is
one graph node regardless of density. Two nearby cells share an edge if any pair of their points is
within the radius. The check is exact: it uses bounding boxes, one representative point per cell,
or pairwise comparison for small cells, and otherwise subdivides both cells and repeats.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.geo import great_circle_km, is_valid_coordinate
from doorstep.operators.components import connected_components
from doorstep.operators.joins import join_skewed_lookup, union_all
from doorstep.rules import EARTH_RADIUS_KM
from doorstep.sources.scratch import materialize, materialize_with_count

_AXES = ("x", "y", "z")
_CELL_PAIR = ["cell_a", "cell_b"]

# The radius as a chord length, in cell widths. It exceeds the cell diagonal, sqrt(3).
_RADIUS_IN_CELLS = 1.75
_ROUNDING_MARGIN = 1e-9
_BITS_PER_AXIS = 21

# Two subcells with at most this many point pairs are compared pairwise.
MAX_DIRECT_PAIRS = 256
# At this depth a subcell is a few nanometres wide, so checking its representative point is enough.
_FINEST_LEVEL = 36


def cluster_by_proximity(
    df: DataFrame,
    lat_col: str,
    lon_col: str,
    radius_km: float,
    max_direct_pairs: int = MAX_DIRECT_PAIRS,
) -> DataFrame:
    """Add a cluster id, ``group``, shared by rows connected by hops of at most ``radius_km``.

    The id is null for rows with missing or invalid coordinates.
    """
    position = _grid_position(F.col(lat_col), F.col(lon_col), radius_km)
    indexed_df = df.withColumn(
        "cell",
        F.when(is_valid_coordinate(F.col(lat_col), F.col(lon_col)), _cell_id(position)),
    )
    points = materialize(
        indexed_df.filter("cell IS NOT NULL")
        .select(
            "cell", F.col(lat_col).alias("lat"), F.col(lon_col).alias("lon"), *position
        )
        .distinct(),
        "points",
    )
    edges = _find_cell_edges(points, radius_km, max_direct_pairs)
    components = connected_components(edges.toDF("a", "b")).toDF("cell", "group")
    clustered_df = join_skewed_lookup(indexed_df, components, ["cell"])
    return clustered_df.withColumn("group", F.coalesce("group", "cell")).drop("cell")


def _grid_position(lat: Column, lon: Column, radius_km: float) -> list[Column]:
    """Return Earth-centred Cartesian coordinates, measured in cell widths."""
    scale = _RADIUS_IN_CELLS / (2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM)))
    if not 0 < scale < 2 ** (_BITS_PER_AXIS - 1):
        raise ValueError(f"a radius of {radius_km} km is too small for the grid")
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return [
        (value * scale).alias(axis)
        for value, axis in zip(unit_vector, _AXES, strict=True)
    ]


def _cell_id(position: list[Column]) -> Column:
    return sum(
        F.floor(value) * 2 ** (_BITS_PER_AXIS * i) for i, value in enumerate(position)
    )


def _find_cell_edges(
    points: DataFrame, radius_km: float, max_direct_pairs: int
) -> DataFrame:
    def is_within_radius(a: Column, b: Column) -> Column:
        return great_circle_km(a["lat"], a["lon"], b["lat"], b["lon"]) <= radius_km

    representatives_match = is_within_radius(F.col("a.witness"), F.col("b.witness"))
    is_small = F.col("a.points") * F.col("b.points") <= max_direct_pairs

    edges_by_level, pairs = [], _pair_neighbouring_cells(_summarize_subcells(points, 0))
    for level in range(_FINEST_LEVEL + 1):
        cell_cols = [F.col("a.cell").alias("cell_a"), F.col("b.cell").alias("cell_b")]
        pairs = materialize(
            pairs.filter(_boxes_within_radius()).select("a", "b", *cell_cols), "pairs"
        )

        subcell_points = points.select(_subcell_id(level), F.struct("lat", "lon"))
        point_pairs = _expand_pairs(
            pairs.filter(~representatives_match & is_small), subcell_points
        )
        point_matches = point_pairs.filter(is_within_radius(F.col("a"), F.col("b")))
        edges = union_all(
            df.select(_CELL_PAIR)
            for df in (pairs.filter(representatives_match), point_matches)
        )
        edges_by_level.append(materialize(edges.distinct(), "links"))

        dense_pairs = pairs.filter(~is_small).join(
            edges_by_level[-1], _CELL_PAIR, "left_anti"
        )
        unresolved_pairs, unresolved_count = materialize_with_count(
            dense_pairs, "undecided"
        )
        if unresolved_count == 0:
            break
        unresolved_cells = unresolved_pairs.select(
            F.explode(F.array(*_CELL_PAIR)).alias("cell")
        ).distinct()
        remaining_points = points.join(unresolved_cells, "cell", "left_semi")
        pairs = _expand_pairs(
            unresolved_pairs, _summarize_subcells(remaining_points, level + 1)
        )
    return union_all(edges_by_level)


def _subcell_id(level: int) -> Column:
    """Return a point's subcell id after ``level`` subdivisions. Level -1 is a 2x2x2 cell block."""
    return F.array(*[F.floor(F.col(axis) * 2.0**level) for axis in _AXES])


def _summarize_subcells(points: DataFrame, level: int) -> DataFrame:
    """Return one ``(parent, patch)`` row per non-empty subcell.

    ``patch`` holds the subcell's bounding box, point count and representative point (``witness``).
    """
    id_cols = [_subcell_id(level - 1).alias("parent"), _subcell_id(level).alias("id")]
    subcells = points.groupBy("cell", *id_cols).agg(
        F.count("*").alias("points"),
        F.min(F.struct("lat", "lon")).alias("witness"),
        F.array(*map(F.min, _AXES)).alias("low"),
        F.array(*map(F.max, _AXES)).alias("high"),
    )
    summary = F.struct("cell", "id", "points", "witness", "low", "high")
    return subcells.select("parent", summary.alias("patch"))


def _pair_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell with the others in its own and adjacent blocks of up to eight cells.

    Pairs are symmetric, so only half of the neighbour offsets are needed.
    """
    origin = (0,) * len(_AXES)
    neighbour_blocks = [
        F.array(*[F.col("home")[axis] + offset for axis, offset in enumerate(offsets)])
        for offsets in itertools.product((-1, 0, 1), repeat=len(_AXES))
        if offsets >= origin
    ]
    exploded_cells = cells.toDF("home", "a").withColumn(
        "block", F.explode(F.array(neighbour_blocks))
    )
    return exploded_cells.join(cells.toDF("block", "b"), "block").filter(
        "home != block OR a.cell < b.cell"
    )


def _boxes_within_radius() -> Column:
    def axis_distance(axis: int) -> Column:
        a_to_b = F.col("b.low")[axis] - F.col("a.high")[axis]
        b_to_a = F.col("a.low")[axis] - F.col("b.high")[axis]
        return F.greatest(a_to_b, b_to_a, F.lit(0.0))

    return (
        sum(axis_distance(axis) ** 2 for axis in range(len(_AXES)))
        <= (_RADIUS_IN_CELLS + _ROUNDING_MARGIN) ** 2
    )


def _expand_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each subcell pair into all pairs of its ``children``, given as (subcell id, child)."""
    pair_ids = pairs.select(
        *_CELL_PAIR, F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")
    )
    return pair_ids.join(children.toDF("id_a", "a"), "id_a").join(
        children.toDF("id_b", "b"), "id_b"
    )
