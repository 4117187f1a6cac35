"""Test the random forest for large training sets against Spark ML, using synthetic trips."""

from dataclasses import replace
from functools import partial
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from doorstep.ml import bagging, eta, large_forest, queries, training
from doorstep.ml.examples import build_star_examples
from doorstep.ml.experiments import evaluate_outlier_filter
from doorstep.ml.features import category_counts
from tests.building import (
    NOON,
    make_fact,
    make_messages,
    make_payload,
    make_raw_order,
    make_star,
    write_data_folder,
)
from tests.comparing import assert_same_rows, records, to_sorted_tuples

TRIP_SCHEMA = (
    "order_id string, distance_km double, driver_age int, driver_rating double,"
    " vehicle_type string, order_kind string, delivery_time_min double, split string"
)
CATEGORICAL = ("vehicle_type", "order_kind")


def make_trips(spark, count: int, distances: int, rare_vehicles: int = 0):
    rng, rows = Random(4), []
    for i in range(count):
        km = 20 * rng.randrange(distances) / distances
        pace = rng.randrange(2, 5)
        vehicle = f"rare {i}" if i < rare_vehicles else f"pace {pace}"
        kind = rng.choice(["Meal", "Snack", "Buffet"])
        minutes = rng.gauss(5 + km * pace + 9 * (kind == "Buffet"), 2)
        driver = rng.randrange(20, 40), rng.randrange(40, 51) / 10
        rows.append((f"O{i}", km, *driver, vehicle, kind, minutes, "train"))
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def predictions(model, df) -> np.ndarray:
    """Return predicted and actual delivery times in minutes, sorted by order ID."""
    predicted = to_sorted_tuples(
        eta.predict(model, df), "order_id", "predicted_min", "delivery_time_min"
    )
    return np.array([row[1:] for row in sorted(predicted)]).T


@pytest.fixture
def always_large(monkeypatch):
    monkeypatch.setattr(training, "_MAX_SMALL_FOREST_ENTRIES", 0)


def test_high_cardinality_features_use_large_forest_and_keep_all_categories(
    spark, monkeypatch
):
    monkeypatch.setattr(RandomForestRegressor, "fit", Mock(side_effect=AssertionError))
    trips_df = make_trips(spark, 3000, distances=10_000, rare_vehicles=400)
    model = eta.fit_forest(trips_df, CATEGORICAL)
    assert category_counts(model) == {"vehicle_type": 403, "order_kind": 3}
    assert (model.stages[-1].getNumTrees, model.stages[-1].getSeed()) == (200, 42)
    predicted, actual = predictions(model, trips_df)
    assert abs(predicted - actual).mean() < 0.3 * abs(actual.mean() - actual).mean()


def test_trees_match_spark_ml_on_same_sample(spark, always_large, monkeypatch):
    monkeypatch.setattr(bagging, "_POISSON_QUANTILES", np.ones(2**16, np.uint8))
    monkeypatch.setattr(bagging, "_BINS_IN_MEMORY", 10)
    monkeypatch.setattr(bagging, "_ROWS_PER_STEP", 100)
    trips_df = make_trips(spark, 4000, distances=30, rare_vehicles=5)
    training_set = training.build_training_set(trips_df, CATEGORICAL)
    forest = eta.forest(trees=3)
    actual = training_set.fit_forest(forest)
    expected = training_set.fit(forest.setBootstrap(False))
    assert predictions(actual, trips_df) == pytest.approx(
        predictions(expected, trips_df)
    )
    importances = [
        model.stages[-1].featureImportances.toArray() for model in (actual, expected)
    ]
    assert importances[0] == pytest.approx(importances[1])


def test_bootstrap_counts_are_independent_across_trees_and_rows():
    counts = bagging.bootstrap_counts(np.arange(20_000), trees=50, seed=42).astype(
        float
    )
    stats = counts.mean(), counts.var(), (counts == 0).mean()
    assert stats == pytest.approx((1, 1, 1 / np.e), abs=0.01)
    assert abs(np.corrcoef(counts.T) - np.eye(50)).max() < 0.04
    assert abs(np.corrcoef(counts[1:].ravel(), counts[:-1].ravel())[0, 1]) < 0.01
    assert (
        bagging.bootstrap_counts(np.array([7]), trees=50, seed=42) == counts[7]
    ).all()


def test_predictions_match_spark_ml_exactly_without_tree_traversal(spark, monkeypatch):
    training_set = training.build_training_set(
        make_trips(spark, 1000, distances=20), CATEGORICAL
    )
    model = training_set.fit(eta.forest(trees=20))
    # Every other distance falls exactly on a split threshold; the rare vehicles are unseen categories.
    trips_df = make_trips(spark, 1000, distances=40, rare_vehicles=50)
    expected = sorted(
        to_sorted_tuples(model.transform(trips_df), "order_id", "predicted_min")
    )
    monkeypatch.setattr(
        type(model.stages[-1]), "transform", Mock(side_effect=AssertionError)
    )
    assert (
        sorted(
            to_sorted_tuples(eta.predict(model, trips_df), "order_id", "predicted_min")
        )
        == expected
    )


@pytest.fixture
def few_large_trees(always_large, monkeypatch):
    """Force the large-forest code path with 8 trees, and fail if Spark ML's estimator is fitted."""
    monkeypatch.setattr(eta, "forest", partial(eta.forest, trees=8))
    monkeypatch.setattr(RandomForestRegressor, "fit", Mock(side_effect=AssertionError))


def make_trip_star(spark, minutes_per_km: float = 3.0):
    """Build a star schema of one driver's trips, where every 20th is a 9,000+ km outlier."""
    facts = []
    for i in range(400):
        km = i / 20
        recorded_km = km if i % 20 else 9000 + km
        minutes = 5.1 + minutes_per_km * km
        facts.append(
            make_fact(f"O{i}", distance_km=recorded_km, delivery_time_min=minutes)
        )
    return make_star(spark, fact_order=facts)


def test_large_forests_train_concurrently_with_and_without_outliers(
    spark, few_large_trees
):
    variants = {
        row["variant"]: row
        for row in records(evaluate_outlier_filter(make_trip_star(spark)))
    }
    for name, row_count in (("cut", 380), ("uncut", 400)):
        assert variants[name]["train_rows"] + variants[name]["test_rows"] == row_count
        assert variants[name]["mae"] < 0.3 * variants[name]["baseline_mae"]


def test_feature_importance_ignores_floating_point_noise(spark, few_large_trees):
    model = eta.fit_forest(build_star_examples(make_trip_star(spark, minutes_per_km=0)))
    assert (
        to_sorted_tuples(eta.feature_importance(spark, model), "importance")
        == [(0.25,)] * 4
    )


def test_stream_scoring_uses_lookup_tables(
    spark, tmp_path, few_large_trees, monkeypatch
):
    monkeypatch.setattr(
        RandomForestRegressionModel, "transform", Mock(side_effect=AssertionError)
    )
    events = [
        (NOON, make_payload(driver, "picked", NOON, driver_id=driver))
        for driver in ("D", "new")
    ]
    data_dir = write_data_folder(
        tmp_path,
        dim_driver=[make_raw_order(None, driver_id="D") | {"driver_key": 1}],
        fact_order=[make_fact(f"O{i}") for i in range(50)],
        order_messages=make_messages(events),
    )
    scored = to_sorted_tuples(
        queries.stream_eta_scoring(spark, data_dir), "driver_id", "predicted_min"
    )
    assert dict(scored) == {"D": 30.0, "new": None}


def test_metrics_do_not_depend_on_partitioning(spark, tmp_path, few_large_trees):
    star = make_trip_star(spark)
    repartitioned_star = replace(star, fact_order=star.fact_order.repartition(5))
    first = eta.run_training(star, eta.ModelFolder(str(tmp_path / "first")))
    second = eta.run_training(
        repartitioned_star, eta.ModelFolder(str(tmp_path / "second"))
    )
    assert_same_rows(to_sorted_tuples(first.metrics), to_sorted_tuples(second.metrics))


def test_reloaded_large_forest_matches_original_and_scores_unseen_vehicles(
    spark, tmp_path, few_large_trees
):
    model = eta.fit_forest(make_trips(spark, 500, distances=100))
    folder = eta.ModelFolder(str(tmp_path))
    folder.save(model)
    trips_df = make_trips(spark, 100, distances=100, rare_vehicles=10)
    reloaded = sorted(
        to_sorted_tuples(folder.load().transform(trips_df), "order_id", "predicted_min")
    )
    assert [minutes for _order_id, minutes in reloaded] == predictions(model, trips_df)[
        0
    ].tolist()


def test_preaggregation_preserves_sums_and_drops_raw_rows_of_dense_cells():
    bins = np.repeat(np.arange(6, dtype=np.int32), [1, 5000, 31, 32, 2, 2500])
    row_numbers = np.arange(len(bins))
    labels = np.random.default_rng(4).normal(30, 9, len(bins))
    rows = pa.record_batch([bins, row_numbers, labels], ["bin", "row_no", "label"])
    batches = [rows[:0], rows[:1], rows[1:3000], rows[3000:]]
    cells = list(bagging.fold_cells(8, 42, batches))
    assert sum(len(batch["labels"].flatten()) for batch in cells) == 1 + 31 + 2

    counts = bagging.bootstrap_counts(row_numbers, trees=8, seed=42)
    expected = [
        [labels[bins == bin_id] ** power @ counts[bins == bin_id] for power in range(3)]
        for bin_id in range(6)
    ]
    actual = np.zeros_like(expected)
    for row in pa.Table.from_batches(bagging.histograms(8, 42, (), cells)).to_pylist():
        actual[row["bin"], :, row["node"]] += [
            row[name] for name in bagging.STAT_COLUMNS
        ]
    assert actual == pytest.approx(np.array(expected), rel=1e-12)


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write 8,000 trips at 3 min/km over four distinct distances, one above the outlier threshold."""
    facts = [
        make_fact(f"O{i}", distance_km=km, delivery_time_min=3 * km)
        for i, km in enumerate([2.0, 7.0, 15.0, 90.0] * 2000)
    ]
    drivers = [make_raw_order(None, driver_id="D") | {"driver_key": 1}]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_data_folder(data_dir, dim_driver=drivers, fact_order=facts)


@pytest.fixture
def rows_per_level(few_large_trees, monkeypatch) -> list[int]:
    """Record the number of rows scanned per tree level for each fitted forest."""
    counts = []
    grow_levels = large_forest._grow_levels

    def grow_levels_spy(df, *args):
        counts.append(df.count())
        return grow_levels(df, *args)

    monkeypatch.setattr(large_forest, "_grow_levels", grow_levels_spy)
    return counts


def test_outlier_variants_avoid_full_scan_per_tree_level(
    spark, crowded_data, rows_per_level
):
    variants = records(queries.eta_outlier_cut_effect(spark, crowded_data))
    actual = {
        row["variant"]: (row["train_rows"] + row["test_rows"], row["mae"])
        for row in variants
    }
    assert actual == {"cut": (6000, 0), "uncut": (8000, 0)}
    assert len(rows_per_level) == 2 and max(rows_per_level) < 500


def test_feature_importance_uses_preaggregated_trips(
    spark, crowded_data, rows_per_level
):
    importances = to_sorted_tuples(
        queries.eta_feature_importance(spark, crowded_data), "feature", "importance"
    )
    assert {
        feature: importance for feature, importance in importances if importance
    } == {"distance_km": 1}
    assert max(rows_per_level) < 500


def test_every_distance_band_is_learned_from_preaggregated_trips(
    spark, crowded_data, rows_per_level
):
    errors = to_sorted_tuples(
        queries.eta_model_metrics(spark, crowded_data), "segment", "mae"
    )
    assert dict(errors) == {"all": 0, "short": 0, "medium": 0, "long": 0}
    assert max(rows_per_level) < 500


def test_model_trained_on_preaggregated_trips_predicts_holdout(
    spark, crowded_data, rows_per_level
):
    holdout = to_sorted_tuples(
        queries.eta_train_model(spark, crowded_data), "distance_km", "predicted_min"
    )
    assert set(holdout) == {(2, 6), (7, 21), (15, 45)}
    assert max(rows_per_level) < 500
