"""ML queries over a data directory. Each trains the models it needs and saves to scratch space."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from doorstep.lake.sandbox import materialize_curated_orders, build_curated_orders
from doorstep.ml import eta, examples, experiments, scoring
from doorstep.ml.drift import feature_drift
from doorstep.ml.features import FEATURES_COL, encode_orders
from doorstep.ml.late_risk import run_late_risk_training
from doorstep.ml.metrics import BASELINE_COL, PREDICTION_COL, baseline_metrics
from doorstep.ml.zones import fit_zones
from doorstep.sources.datasets import read_table, retained_topic
from doorstep.sources.parquet import read_parquet
from doorstep.sources.scratch import scratch_folder
from doorstep.streaming.replay import catch_up
from doorstep.warehouse.star import read_star


def eta_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ETA model's examples with a deterministic 80/20 train/test split."""
    return examples.materialize_examples(read_star(spark, data_dir))


def eta_example_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that have a driver, have complete features, and pass the 20 km cutoff."""
    return examples.example_funnel(read_star(spark, data_dir))


def eta_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode curated orders as feature arrays, using the vehicle categories seen in training."""
    orders = build_curated_orders(spark, data_dir).filter(examples.has_features())
    encoded = encode_orders(orders, _training_rows(spark, data_dir))
    return encoded.select("order_id", "vehicle_type", "known_vehicle", FEATURES_COL)


def eta_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training rows and the scorable curated orders."""
    scorable = build_curated_orders(spark, data_dir).filter(scoring.is_scorable())
    return feature_drift(_training_rows(spark, data_dir), scorable)


def eta_rule_of_thumb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each curated order's minutes at 18 km/h and flag actuals within 25% of the estimate."""
    trips = build_curated_orders(spark, data_dir).select(
        "order_id", "distance_km", examples.LABEL
    )
    return scoring.score_by_rule(trips)


def eta_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test errors for the two baselines: the training mean and the 18 km/h rule of thumb."""
    return baseline_metrics(examples.build_star_examples(read_star(spark, data_dir)))


def eta_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest and return each held-out order's label, mean baseline and prediction."""
    predictions = eta.run_training(
        read_star(spark, data_dir), _model_folder(spark)
    ).predictions
    return predictions.select(
        "order_id", "distance_km", examples.LABEL, BASELINE_COL, PREDICTION_COL
    )


def eta_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest with the mean baseline on held-out orders, overall and by distance band."""
    return eta.run_training(read_star(spark, data_dir), _model_folder(spark)).metrics


def eta_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the forest's four features."""
    return eta.feature_importance(spark, _train_forest(spark, data_dir))


def eta_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all curated orders with the model reloaded from storage."""
    folder = _train_and_save_model(spark, data_dir)
    orders = materialize_curated_orders(spark, data_dir)
    return scoring.run_batch_scoring(folder, orders, scratch_folder(spark, "scores"))


def stream_eta_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming job that predicts the delivery time for each pick-up message on the topic."""
    path = scratch_folder(spark, "scores")
    job = partial(
        scoring.start_live_scoring,
        folder=_train_and_save_model(spark, data_dir),
        drivers=read_table(spark, data_dir, "dim_driver"),
        path=path,
    )
    catch_up(spark, retained_topic(spark, data_dir), job)
    return read_parquet(spark, scoring.LIVE_PREDICTION, path)


def eta_with_order_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from forests trained on the lake without and with order type."""
    orders = build_curated_orders(spark, data_dir)
    return experiments.compare_with_order_type(orders, _model_folder(spark))


def eta_outlier_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest's test errors with and without the 20 km distance cutoff."""
    return experiments.evaluate_outlier_filter(read_star(spark, data_dir))


def eta_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate linear, random forest and GBT models, and report the best one's test error."""
    return experiments.select_model(read_star(spark, data_dir), _model_folder(spark))


def late_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out order exceeds the 45-minute limit."""
    result = run_late_risk_training(read_star(spark, data_dir), _model_folder(spark))
    return result.predictions.select(
        "order_id", "distance_km", "is_late", "base_rate", "late_probability"
    )


def delivery_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to one of 24 zones clustered from drop-off points, ignoring city labels."""
    return fit_zones(
        build_curated_orders(spark, data_dir), scratch_folder(spark, "zones")
    )


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.build_star_examples(read_star(spark, data_dir)).filter(
        ~examples.is_test()
    )


def _model_folder(spark: SparkSession) -> eta.ModelFolder:
    return eta.ModelFolder(scratch_folder(spark, "model"))


def _train_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    return eta.fit_forest(examples.build_star_examples(read_star(spark, data_dir)))


def _train_and_save_model(spark: SparkSession, data_dir: str) -> eta.ModelFolder:
    folder = _model_folder(spark)
    folder.save(_train_forest(spark, data_dir))
    return folder
