"""Test non-SQL reports against brute-force reference results, and dashboard sort order."""

import math
from random import Random
from statistics import fmean, pstdev

import pytest

from doorstep.operators import skew
from doorstep.reports import queries
from doorstep.specs import sql_spec
from doorstep.warehouse.queries import driver_history
from tests.awkward import EdgeCaseData
from tests.brute_force import cluster_by_distance, group_by, is_finite
from tests.building import INFINITY, make_fact, write_data_folder
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    records,
    run_sql,
    to_sorted_tuples,
)

FACTS_WITH_ZONE_AND_DATE = (
    "fact_order JOIN dim_zone USING (zone_key) JOIN dim_date USING (date_key)"
)


@pytest.fixture(scope="module")
def varied_data(tmp_path_factory) -> str:
    """Write the edge-case star schema with enough extra facts to force sketches to approximate."""
    rng = Random(6)
    tables = EdgeCaseData(seed=2).tables()
    tables["fact_order"] += [
        make_fact("far", distance_km=INFINITY),
        make_fact("alone", zone_key=5),
    ]
    tables["fact_order"] += [
        make_fact(
            f"V{i}",
            restaurant_key=rng.choice([1, 2, 4, rng.randrange(5000)]),
            driver_key=rng.choice([1, 2, 5, rng.randrange(50_000)]),
            date_key=rng.choice([1, 2]),
            distance_km=rng.lognormvariate(1.5, 0.8),
            delivery_time_min=rng.gauss(35, 15),
        )
        for i in range(30_000)
    ]
    return write_data_folder(tmp_path_factory.mktemp("varied"), **tables)


def fetch_rows(from_clause: str, data_dir: str) -> list[dict]:
    return records(run_sql(f"SELECT * FROM {from_clause}", data_dir))


def test_outlier_trimming(spark, varied_data):
    def compute_trimmed_stats(distances: list[float]) -> tuple:
        retained, iterations = distances, 0
        while iterations < 30:
            mean, threshold = fmean(retained), 3 * pstdev(retained)
            inliers = [km for km in retained if abs(km - mean) <= threshold]
            if len(inliers) == len(retained):
                break
            retained, iterations = inliers, iterations + 1
        return (
            iterations,
            len(retained),
            len(distances) - len(retained),
            fmean(retained),
            pstdev(retained),
            max(retained),
        )

    facts = fetch_rows("fact_order JOIN dim_zone USING (zone_key)", varied_data)
    valid_facts = [row for row in facts if is_finite(row["distance_km"])]
    expected = [
        (city, *compute_trimmed_stats([row["distance_km"] for row in rows]))
        for city, rows in group_by(valid_facts, lambda row: row["city"]).items()
    ]
    assert_same_rows(
        to_sorted_tuples(queries.distance_outlier_trimming(spark, varied_data)),
        expected,
    )


def test_delay_attribution(spark, varied_data):
    trips = fetch_rows(
        """fact_order JOIN dim_restaurant USING (restaurant_key) JOIN dim_driver USING (driver_key)
        WHERE distance_km BETWEEN 0 AND 20 AND isfinite(delivery_time_min)""",
        varied_data,
    )
    for trip in trips:
        excess = trip["delivery_time_min"] - 5 - trip["distance_km"] / 18 * 60
        trip.update(excess=excess, restaurant=0.0, driver=0.0)
    mean = fmean(trip["excess"] for trip in trips)
    trip_groups = {
        "restaurant": group_by(trips, lambda trip: trip["restaurant_key"]).values(),
        "driver": group_by(trips, lambda trip: trip["driver_key"]).values(),
    }
    for factor, other_factor in [
        ("restaurant", "driver"),
        ("driver", "restaurant"),
    ] * 10:
        for group in trip_groups[factor]:
            effect = sum(
                trip["excess"] - mean - trip[other_factor] for trip in group
            ) / (len(group) + 10)
            for trip in group:
                trip[factor] = effect

    expected = [
        (factor, group[0][f"{factor}_id"], len(group), group[0][factor])
        for factor in trip_groups
        for group in trip_groups[factor]
    ]
    assert_same_rows(
        to_sorted_tuples(queries.delay_attribution(spark, varied_data)), expected
    )


@pytest.mark.parametrize("folder", ["awkward_data", "medium_data"])
def test_restaurant_districts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    restaurants = {
        row["restaurant_key"]: row for row in fetch_rows("dim_restaurant", data_dir)
    }
    points = {
        key: (row["restaurant_lat"], row["restaurant_lon"])
        for key, row in restaurants.items()
    }
    facts = fetch_rows("fact_order", data_dir)
    expected = []
    for district in cluster_by_distance(points, 1.5):
        ids = [restaurants[key]["restaurant_id"] for key in district]
        order_count = sum(row["restaurant_key"] in district for row in facts)
        expected += [
            (restaurant_id, min(ids), len(ids), order_count) for restaurant_id in ids
        ]
    assert_same_rows(
        to_sorted_tuples(queries.restaurant_districts(spark, data_dir)), expected
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, varied_data
):
    facts = fetch_rows(
        f"{FACTS_WITH_ZONE_AND_DATE} WHERE NOT isnan(delivery_time_min)", varied_data
    )
    facts_by_city_day = group_by(facts, lambda row: (row["city"], row["order_date"]))
    actual = to_sorted_tuples(queries.approx_delivery_percentiles(spark, varied_data))
    assert [row[:2] for row in actual] == sorted(facts_by_city_day)
    for city, day, count, *estimates in actual:
        delivery_times = sorted(
            row["delivery_time_min"] for row in facts_by_city_day[city, day]
        )
        assert count == len(delivery_times)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in delivery_times[max(min_rank - 1, 0) : max_rank]


def test_approx_distinct_counts_are_within_five_percent(spark, varied_data):
    facts = fetch_rows(FACTS_WITH_ZONE_AND_DATE, varied_data)
    facts_by_period = group_by(
        facts, lambda row: (row["city"], "day", row["order_date"])
    )
    facts_by_period |= group_by(
        facts, lambda row: (row["city"], "month", row["order_date"].replace(day=1))
    )
    actual = to_sorted_tuples(queries.approx_active_drivers(spark, varied_data))
    assert [row[:3] for row in actual] == sorted(facts_by_period)
    for *period, order_count, driver_count, restaurant_count in actual:
        rows = facts_by_period[tuple(period)]
        assert order_count == len(rows)
        for key, estimate in (
            ("driver_key", driver_count),
            ("restaurant_key", restaurant_count),
        ):
            assert estimate == pytest.approx(
                len({row[key] for row in rows} - {None}), rel=0.05
            )


@pytest.mark.parametrize(
    "report",
    [
        queries.distance_outlier_trimming,
        queries.delay_attribution,
        queries.restaurant_districts,
        queries.approx_delivery_percentiles,
        queries.approx_active_drivers,
    ],
)
def test_empty_star_schema_returns_empty_report(spark, empty_data, report):
    assert report(spark, empty_data).collect() == []


def test_driver_history_matches_spec_when_skewed_keys_are_split_by_time(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 10)
    expected = run_sql(sql_spec("driver_history"), awkward_data)
    assert_same_table(driver_history(spark, awkward_data), expected)


@pytest.mark.parametrize(
    ("report", "position"),
    [
        (
            queries.report_orders_by_hour_city,
            lambda row: (math.inf if row.hour is None else row.hour, row.city),
        ),
        (queries.report_avg_time_by_day_city, lambda row: (row.order_date, row.city)),
        (
            queries.report_top_late_restaurants,
            lambda row: (-row.late_orders, row.restaurant_id),
        ),
    ],
)
def test_dashboard_rows_are_sorted_for_display(spark, awkward_data, report, position):
    rows = report(spark, awkward_data).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=position)
