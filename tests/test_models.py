"""Test model accuracy on holdout orders generated from a known formula, plus edge-case rows."""

import math
from dataclasses import replace
from random import Random
from statistics import fmean, pvariance
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.ml import eta, examples, queries, scoring, zones
from doorstep.ml.features import category_counts
from doorstep.ml.training import NoTrainingRowsError, build_training_set
from doorstep.specs import sql_spec
from doorstep.warehouse.star import read_star
from tests.awkward import EdgeCaseData
from tests.brute_force import distance_km, group_by
from tests.building import (
    NOON,
    at,
    curated,
    make_fact,
    make_df,
    make_messages,
    make_payload,
    make_raw_order,
    make_star,
    write_data_folder,
)
from tests.comparing import assert_same_rows, records, run_sql, to_sorted_tuples
from tests.sessions import side_by_side

MINUTES_PER_KM = {"motorcycle": 2.5, "scooter": 3.0, "bicycle": 4.5}
MODEL_QUERIES = (
    queries.eta_model_selection,
    queries.eta_with_order_type,
    queries.eta_outlier_cut_effect,
    queries.stream_eta_scoring,
    queries.eta_batch_scoring,
    queries.eta_train_model,
    queries.eta_model_metrics,
    queries.eta_feature_importance,
    queries.late_risk_model,
    queries.delivery_zone_clusters,
)


@pytest.fixture(scope="module")
def learnable_data(tmp_path_factory) -> str:
    rng = Random(8)
    tables = EdgeCaseData(seed=3).tables()
    tables["fact_order"] = tables["fact_order"][:100]
    drivers = [
        {
            "driver_key": key,
            "driver_id": f"F{key}",
            "driver_age": rng.randrange(20, 50),
            "driver_rating": rng.randrange(35, 51) / 10,
            "vehicle_type": list(MINUTES_PER_KM)[key % 3],
        }
        for key in range(100, 130)
    ]
    tables["dim_driver"] += drivers
    for i in range(3000):
        trip = rng.choice(drivers) | {
            "delivery_lat": rng.uniform(3.87, 4.13),
            "delivery_lon": rng.uniform(60.87, 61.13),
        }
        km = distance_km((4.0, 61.0), (trip["delivery_lat"], trip["delivery_lon"]))
        minutes = rng.gauss(5 + km * MINUTES_PER_KM[trip["vehicle_type"]], 2)
        trip |= {
            "distance_km": km,
            "delivery_time_min": minutes,
            "is_late": minutes > 45,
        }
        order_id, delivered_at = f"L{i}", at(15 + minutes)
        tables["fact_order"].append(make_fact(order_id, **trip))
        tables["raw_orders"].append(
            make_raw_order(order_id, time_delivered=delivered_at, **trip)
        )
        pickup_event = (NOON, make_payload(order_id, "picked", NOON, **trip))
        tables["order_messages"] += make_messages([pickup_event], i)
    return write_data_folder(tmp_path_factory.mktemp("learnable"), **tables)


@pytest.fixture(scope="module")
def result_of(spark, learnable_data):
    def run_query(session, query):
        return records(query(session, learnable_data))

    with side_by_side(spark, run_query, MODEL_QUERIES) as futures:
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def split(learnable_data) -> dict[str, list[dict]]:
    rows = records(run_sql(sql_spec("eta_training_set"), learnable_data))
    return group_by(rows, lambda row: row["split"])


@pytest.fixture(scope="module")
def mean_label(split) -> float:
    return fmean(row["delivery_time_min"] for row in split["train"])


@pytest.fixture(scope="module")
def lake_orders(learnable_data) -> dict[str, dict]:
    rows = records(run_sql(sql_spec("lake_batch_job"), learnable_data))
    return {row["order_id"]: row for row in rows}


def mae(rows: list[dict], prediction: str | float) -> float:
    """Return the mean absolute error of a prediction column or a constant prediction."""
    return fmean(
        abs(row.get(prediction, prediction) - row["delivery_time_min"]) for row in rows
    )


def columns(rows: list[dict], *names: str) -> list[tuple]:
    return [tuple(row[name] for name in names) for row in rows]


def test_forest_scores_all_test_rows_and_beats_mean_baseline(
    result_of, split, mean_label
):
    predicted = result_of(queries.eta_train_model)
    compare_cols = ("order_id", "delivery_time_min")
    assert_same_rows(
        columns(predicted, *compare_cols), columns(split["test"], *compare_cols)
    )
    labels = [row["delivery_time_min"] for row in split["train"]]
    assert all(min(labels) <= row["predicted_min"] <= max(labels) for row in predicted)
    assert all(row["baseline_min"] == pytest.approx(mean_label) for row in predicted)
    assert mae(predicted, "predicted_min") < 0.3 * mae(predicted, mean_label)


def test_metrics_match_predictions_from_separate_training_run(result_of, mean_label):
    def get_distance_band(row: dict) -> str:
        return ("short", "medium", "long")[
            (row["distance_km"] >= 5) + (row["distance_km"] >= 10)
        ]

    def compute_metrics(rows: list[dict]) -> tuple:
        labels = [row["delivery_time_min"] for row in rows]
        mse = fmean(
            (row["predicted_min"] - row["delivery_time_min"]) ** 2 for row in rows
        )
        baseline = mae(rows, mean_label), math.sqrt(
            fmean((y - mean_label) ** 2 for y in labels)
        )
        model = mae(rows, "predicted_min"), math.sqrt(mse), 1 - mse / pvariance(labels)
        return len(rows), *baseline, *model, 100 * (1 - model[0] / baseline[0])

    predicted = result_of(queries.eta_train_model)
    segments = {"all": predicted} | group_by(predicted, get_distance_band)
    reported = [tuple(row.values()) for row in result_of(queries.eta_model_metrics)]
    assert_same_rows(
        reported, [(name, *compute_metrics(rows)) for name, rows in segments.items()]
    )


def test_feature_importance_ranks_distance_and_vehicle_type_highest(result_of):
    ranked = sorted(
        result_of(queries.eta_feature_importance), key=lambda row: -row["importance"]
    )
    assert [row["importance_rank"] for row in ranked] == [1, 2, 3, 4]
    assert [row["feature"] for row in ranked[:2]] == ["distance_km", "vehicle_type"]
    assert sum(row["importance"] for row in ranked) == pytest.approx(1)


def test_batch_scoring_predicts_exactly_the_scorable_orders(
    result_of, lake_orders, mean_label
):
    scored = result_of(queries.eta_batch_scoring)
    assert sorted(row["order_id"] for row in scored) == sorted(lake_orders)
    for row in scored:
        order = lake_orders[row["order_id"]]
        has_features = None not in (
            order["driver_age"],
            order["driver_rating"],
            order["vehicle_type"],
        )
        assert row["scorable"] == (has_features and order["distance_km"] <= 20)
        assert row["scorable"] == (row["predicted_min"] is not None)
    predicted = [row for row in scored if row["scorable"]]
    assert mae(predicted, "predicted_min") < 0.4 * mae(predicted, mean_label)


def test_streaming_predictions_match_batch_predictions(result_of, learnable_data):
    events = records(run_sql(sql_spec("events_decode"), learnable_data))
    pickup_events = [
        event for event in events if event["usable"] and event["status"] == "picked"
    ]
    stream_rows = result_of(queries.stream_eta_scoring)
    key_cols = ("msg_offset", "order_id", "driver_id")
    assert_same_rows(columns(stream_rows, *key_cols), columns(pickup_events, *key_cols))
    assert all(
        row["scorable"] == (row["predicted_min"] is not None) for row in stream_rows
    )

    def select_learnable(rows: list[dict]) -> list[tuple]:
        return [
            row
            for row in columns(rows, "order_id", "predicted_min")
            if row[0].startswith("L")
        ]

    assert_same_rows(
        select_learnable(stream_rows),
        select_learnable(result_of(queries.eta_batch_scoring)),
    )


def test_forests_with_and_without_order_type_beat_mean_baseline(result_of):
    predicted = result_of(queries.eta_with_order_type)
    for prediction_col in ("predicted_four_min", "predicted_five_min"):
        assert mae(predicted, prediction_col) < 0.4 * mae(predicted, "baseline_min")


def test_outlier_variants_are_evaluated_on_their_own_rows(result_of, split, mean_label):
    filtered, unfiltered = sorted(
        result_of(queries.eta_outlier_cut_effect), key=lambda row: row["variant"]
    )
    assert (filtered["train_rows"], filtered["test_rows"]) == (
        len(split["train"]),
        len(split["test"]),
    )
    assert filtered["baseline_mae"] == pytest.approx(mae(split["test"], mean_label))
    assert filtered["max_distance_km"] <= 20 < unfiltered["max_distance_km"]
    assert unfiltered["train_rows"] > filtered["train_rows"]
    for variant in (filtered, unfiltered):
        assert variant["mae"] < min(variant["rmse"], 0.3 * variant["baseline_mae"])


def test_only_best_candidate_is_evaluated_on_test_set(result_of, split):
    best, *others = sorted(
        result_of(queries.eta_model_selection), key=lambda row: row["cv_mae"]
    )
    assert columns(others, "chosen", "test_mae") == [(False, None)] * 2
    assert best["chosen"] and best["test_mae"] < 0.3 * best["baseline_mae"]
    assert (best["train_rows"], best["test_rows"]) == (
        len(split["train"]),
        len(split["test"]),
    )


def test_late_risk_has_high_auc_and_low_brier_score(result_of, split):
    rows = result_of(queries.late_risk_model)
    assert len(rows) == sum(row["is_late"] is not None for row in split["test"])
    assert all(0 <= row["late_probability"] <= 1 for row in rows)
    rows_by_label = group_by(rows, lambda row: row["is_late"])
    is_concordant = [
        late["late_probability"] > on_time["late_probability"]
        for late in rows_by_label[True]
        for on_time in rows_by_label[False]
    ]
    assert fmean(is_concordant) > 0.9

    def brier_score(probability_col: str) -> float:
        return fmean((row[probability_col] - row["is_late"]) ** 2 for row in rows)

    assert brier_score("late_probability") < 0.5 * brier_score("base_rate")


def test_orders_are_assigned_to_nearest_of_24_converged_zones(result_of, lake_orders):
    rows = result_of(queries.delivery_zone_clusters)
    valid_order_ids = [
        key for key, order in lake_orders.items() if order["distance_km"] <= 20
    ]
    assert sorted(row["order_id"] for row in rows) == sorted(valid_order_ids)
    assert {row["zone_no"] for row in rows} == set(range(1, 25))

    clusters = group_by(rows, lambda row: (row["centre_lat"], row["centre_lon"]))
    cost = cost_around_means = 0.0
    for centroid, orders in clusters.items():
        points = columns(orders, "delivery_lat", "delivery_lon")
        mean = [fmean(axis) for axis in zip(*points, strict=True)]
        for point in points:
            min_distance = min(math.dist(point, other) for other in clusters)
            assert math.dist(point, centroid) == pytest.approx(min_distance)
            cost += min_distance**2
            cost_around_means += math.dist(point, mean) ** 2
    assert cost_around_means >= 0.98 * cost


def test_imbalanced_clusters_each_get_a_zone(spark, tmp_path):
    rng, orders = Random(9), []
    for town in range(24):
        for i in range(400 if town < 3 else 8):
            lat = rng.gauss(town // 5, 0.02)
            lon = rng.gauss(town % 5, 0.02)
            coordinates = dict(
                zip(schemas.COORDINATES.names, (lat, lon, lat, lon), strict=True)
            )
            orders.append(make_raw_order(f"{town}/{i}", **coordinates))
    assigned = to_sorted_tuples(zones.fit_zones(curated(spark, *orders), str(tmp_path)))
    pairs = {
        (order_id.split("/")[0], zone)
        for order_id, _lat, _lon, zone, *_centroid in assigned
    }
    assert len(pairs) == len({zone for _town, zone in pairs}) == 24


def test_each_point_is_saved_as_centroid_when_fewer_points_than_zones(spark, tmp_path):
    orders_df = curated(
        spark,
        make_raw_order("A"),
        make_raw_order("B"),
        make_raw_order("C", delivery_lat=4.06),
    )
    assigned_df = zones.fit_zones(orders_df, str(tmp_path))
    assert to_sorted_tuples(assigned_df, "order_id", "zone_no") == [
        ("A", 1),
        ("B", 1),
        ("C", 2),
    ]
    centroids_df = spark.read.parquet(f"{tmp_path}/centres")
    assert to_sorted_tuples(centroids_df) == [(1, 4.05, 61.05), (2, 4.06, 61.05)]


def test_small_model_has_no_test_leakage_and_scores_unseen_vehicles_after_reload(
    spark, tmp_path
):
    facts_df = make_df(
        spark, schemas.FACT_ORDER, [make_fact(f"O{i}") for i in range(20)]
    )
    poisoned_label = F.when(examples.is_test(), 1e6).otherwise(30.0)
    poisoned_df = examples.with_split(facts_df).withColumn(
        "delivery_time_min", poisoned_label
    )
    folder = eta.ModelFolder(str(tmp_path))
    result = eta.run_training(replace(make_star(spark), fact_order=poisoned_df), folder)
    assert set(
        to_sorted_tuples(result.predictions, "delivery_time_min", "predicted_min")
    ) == {(1e6, 30.0)}

    orders_df = curated(
        spark,
        *[
            make_raw_order(str(vehicle), vehicle_type=vehicle)
            for vehicle in ("sled", None)
        ],
    )
    scored = to_sorted_tuples(
        scoring.score(folder.load(), orders_df), "vehicle_type", "predicted_min"
    )
    assert scored == [("sled", 30.0), (None, None)]


def test_estimator_receives_all_rows_and_categories_at_full_precision(spark):
    vehicles = ["scooter", ""] * 10 + [f"note {i}" for i in range(38)]
    orders = [
        make_raw_order(f"O{i}", vehicle_type=vehicle)
        for i, vehicle in enumerate(vehicles)
    ]
    train_df = curated(spark, *orders).withColumn("split", F.lit("train"))
    estimator, vectors = Mock(), []
    estimator.getLabelCol.return_value = examples.LABEL
    estimator.fit.side_effect = lambda encoded_df: vectors.extend(
        row.features for row in encoded_df.collect()
    )

    model = build_training_set(train_df.union(train_df)).fit(estimator)
    assert category_counts(model) == {"vehicle_type": 40}
    assert (
        len(vectors) == 2 * len(vehicles)
        and len({vector.indices[0] for vector in vectors}) == 40
    )
    assert {vector[40] for vector in vectors} == {train_df.first().distance_km}


def test_models_beat_mean_baseline_on_realistic_data(spark, medium_data):
    def run_query(session, query):
        return records(query(session, medium_data))

    model_queries = (
        queries.eta_train_model,
        queries.eta_with_order_type,
        queries.eta_outlier_cut_effect,
    )
    with side_by_side(spark, run_query, model_queries) as futures:
        default_rows, order_type_rows, variants = (
            futures[query].result() for query in model_queries
        )
    assert mae(default_rows, "predicted_min") <= 0.6 * mae(default_rows, "baseline_min")
    for prediction_col in ("predicted_four_min", "predicted_five_min"):
        assert mae(order_type_rows, prediction_col) <= 0.7 * mae(
            order_type_rows, "baseline_min"
        )
    assert all(variant["mae"] <= 0.7 * variant["baseline_mae"] for variant in variants)


def test_fit_zones_raises_when_not_converged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zones, "_MAX_REFINEMENTS", 0)
    orders = [make_raw_order(f"O{i}", delivery_lat=4 + i / 100) for i in range(5)]
    with pytest.raises(RuntimeError, match="not settled"):
        zones.fit_zones(curated(spark, *orders), str(tmp_path), zones=2)


def test_fit_forest_raises_on_empty_training_set(spark, empty_data):
    with pytest.raises(NoTrainingRowsError):
        eta.fit_forest(examples.build_star_examples(read_star(spark, empty_data)))
