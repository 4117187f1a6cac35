from random import Random

import pytest
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.operators.components import connected_components
from doorstep.operators.joins import (
    join_null_safe,
    join_skewed_lookup,
    find_rows_with_duplicate_keys,
)
from doorstep.operators.numbering import add_row_numbers
from doorstep.operators.proximity import cluster_by_proximity
from doorstep.operators.ranking import (
    all_but_first_per_group,
    first_per_group,
    top_per_group,
)
from tests import brute_force
from tests.building import NAN, make_df
from tests.comparing import assert_same_rows, to_sorted_tuples

KEY_VALUE_SCHEMA = schemas.schema(key=schemas.TEXT, value=schemas.LONG)


def make_key_value_df(spark, pairs):
    return make_df(
        spark, KEY_VALUE_SCHEMA, [{"key": key, "value": value} for key, value in pairs]
    )


def to_component_sets(labels: list[tuple]) -> set[frozenset]:
    groups = brute_force.group_by(labels, lambda pair: pair[1])
    return {frozenset(member for member, _label in group) for group in groups.values()}


def test_ranking_splits_groups_with_ties_into_first_and_rest(spark):
    rng = Random(3)
    keys = ["hot"] * 20 + [None, "", *map(str, range(40))]
    pairs = [(rng.choice(keys), rng.randrange(5)) for _ in range(300)]
    groups = [
        sorted(group)
        for group in brute_force.group_by(pairs, lambda pair: pair[0]).values()
    ]
    df = make_key_value_df(spark, pairs).repartition(5)
    rank_args = (["key"], ["value"])

    assert_same_rows(
        to_sorted_tuples(first_per_group(df, *rank_args)),
        [group[0] for group in groups],
    )
    expected_rest = [pair for group in groups for pair in group[1:]]
    assert_same_rows(
        to_sorted_tuples(all_but_first_per_group(df, *rank_args)), expected_rest
    )
    expected_top = [
        (*pair, rank) for group in groups for rank, pair in enumerate(group[:3], 1)
    ]
    assert_same_rows(
        to_sorted_tuples(top_per_group(df, *rank_args, 3, "rank")), expected_top
    )


def test_null_keys_match_only_in_the_null_safe_join(spark):
    df = make_key_value_df(spark, [("a", 1), (None, 2)])
    lookup_df = make_key_value_df(spark, [("a", 10), (None, 20)]).withColumnRenamed(
        "value", "found"
    )
    assert to_sorted_tuples(join_skewed_lookup(df, lookup_df, ["key"])) == [
        ("a", 1, 10),
        (None, 2, None),
    ]
    assert to_sorted_tuples(join_null_safe(df, lookup_df, ["key"], "left")) == [
        ("a", 1, 10),
        (None, 2, 20),
    ]


def test_null_keys_are_not_duplicates(spark):
    df = make_key_value_df(spark, [("a", 1), ("a", 1), ("a ", 2), (None, 3), (None, 3)])
    assert to_sorted_tuples(find_rows_with_duplicate_keys(df, "key")) == [
        ("a", 1),
        ("a", 1),
    ]


@pytest.mark.parametrize("rows_per_range", [10, 10_000])
def test_row_numbers_follow_global_order_without_gaps(spark, rows_per_range):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).select(F.col("id").cast("string").alias("key"))
    numbered_df = add_row_numbers(df, 3000, ["key"], "number", 2**40, rows_per_range)
    expected = enumerate(sorted(map(str, range(3000))), 2**40 + 1)
    assert to_sorted_tuples(numbered_df, "number", "key") == list(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(4)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, spoke) for spoke in range(1001, 1200)] + [
        (5000, 5000),
        (1, 0),
        (1, 0),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    schema = schemas.schema(a=schemas.LONG, b=schemas.LONG)
    labels_df = connected_components(
        make_df(spark, schema, [{"a": a, "b": b} for a, b in edges])
    )
    nodes = {node for edge in edges for node in edge}
    assert to_component_sets(to_sorted_tuples(labels_df)) == brute_force.components(
        nodes, edges
    )


def test_proximity_clusters_match_brute_force(spark):
    rng = Random(5)

    def make_points(lat, lon, spread, count):
        return [
            (lat + rng.uniform(0, spread), lon + rng.uniform(0, spread))
            for _ in range(count)
        ]

    sparse = make_points(4.0, 61.0, 0.15, 120)
    dense_just_in_range = make_points(10.0, 10.0, 0.002, 60) + make_points(
        10.0152, 10.0, 0.002, 60
    )
    dense_just_out_of_range = make_points(0.0, 20.0, 0.002, 60) + make_points(
        0.0114, 20.0114, 0.002, 60
    )
    antimeridian_and_pole = [
        (0.0, 179.995),
        (0.0, -179.995),
        (89.995, 0.0),
        (89.995, 180.0),
        (90.0, 7.0),
    ]
    points = dict(
        enumerate(sparse + sparse[:5] + dense_just_in_range + dense_just_out_of_range)
    )
    points |= dict(enumerate(antimeridian_and_pole, 1000))
    invalid_points = {-1: (NAN, 0.0), -2: (95.0, 0.0), -3: (None, 0.0)}

    schema = schemas.schema(id=schemas.LONG, lat=schemas.DOUBLE, lon=schemas.DOUBLE)
    rows = [
        {"id": key, "lat": lat, "lon": lon}
        for key, (lat, lon) in (points | invalid_points).items()
    ]
    cluster_by_id = dict(
        to_sorted_tuples(
            cluster_by_proximity(make_df(spark, schema, rows), "lat", "lon", 1.5),
            "id",
            "group",
        )
    )
    assert [cluster_by_id.pop(key) for key in invalid_points] == [None] * len(
        invalid_points
    )
    assert to_component_sets(
        list(cluster_by_id.items())
    ) == brute_force.cluster_by_distance(points, 1.5)
