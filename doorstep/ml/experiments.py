"""ETA model experiments: order type as a feature, distance outlier filtering, model selection."""

from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.ml import metrics
from doorstep.ml.eta import ModelFolder, fit_forest, forest, predict
from doorstep.ml.examples import (
    LABEL,
    SEED,
    build_curated_examples,
    is_test,
    is_within_distance_cutoff,
    materialize_examples,
)
from doorstep.ml.metrics import (
    BASELINE_COL,
    PREDICTION_COL,
    held_out,
    train_scalar_subquery,
)
from doorstep.ml.training import build_training_set
from doorstep.operators.joins import union_all
from doorstep.session import run_concurrently
from doorstep.sources.scratch import materialize
from doorstep.warehouse.star import StarSchema

NUM_FOLDS = 3


def compare_with_order_type(curated: DataFrame, folder: ModelFolder) -> DataFrame:
    """Return test predictions from forests without and with order type, and save the latter model."""
    examples = materialize(build_curated_examples(curated), "examples")
    fit_tasks = {
        "predicted_four_min": partial(fit_forest, examples),
        "predicted_five_min": partial(
            fit_forest, examples, ("vehicle_type", "order_kind")
        ),
    }
    models = run_concurrently(curated.sparkSession, fit_tasks)
    folder.save(models["predicted_five_min"])

    predictions = held_out(examples)
    for name, model in models.items():
        predictions = predict(model, predictions, name)
    predictions = materialize(
        predictions.select("order_id", "order_type", LABEL, BASELINE_COL, *models),
        "predictions",
    )
    folder.save_metrics(
        union_all(
            predictions.agg(
                F.lit(name).alias("model"), *metrics.regression_metrics(name)
            )
            for name in models
        )
    )
    return predictions


def evaluate_outlier_filter(star: StarSchema) -> DataFrame:
    """Return test errors for forests trained and evaluated with and without the distance cutoff."""

    def evaluate(variant: str, examples: DataFrame) -> DataFrame:
        errors = predict(fit_forest(examples), held_out(examples)).agg(
            F.count("*").alias("test_rows"),
            *metrics.baseline_errors(),
            *metrics.regression_metrics(PREDICTION_COL),
        )
        return errors.select(
            F.lit(variant).alias("variant"),
            train_scalar_subquery(examples, F.count("*")).alias("train_rows"),
            "test_rows",
            examples.agg(F.max("distance_km")).scalar().alias("max_distance_km"),
            "baseline_mae",
            "baseline_rmse",
            "mae",
            "rmse",
        )

    unfiltered = materialize_examples(star, cut_outliers=False)
    variants = {
        "cut": unfiltered.filter(is_within_distance_cutoff()),
        "uncut": unfiltered,
    }
    evaluations = {
        name: partial(evaluate, name, examples) for name, examples in variants.items()
    }
    return union_all(run_concurrently(unfiltered.sparkSession, evaluations).values())


def candidate_estimators() -> dict[str, Estimator]:
    column_params = {"labelCol": LABEL, "predictionCol": PREDICTION_COL}
    return {
        "linear": LinearRegression(regParam=1e-6, solver="normal", **column_params),
        "random_forest": forest(trees=50),
        "boosted_trees": GBTRegressor(
            maxIter=12,
            stepSize=0.25,
            maxDepth=4,
            maxBins=48,
            seed=SEED,
            **column_params,
        ),
    }


def select_model(star: StarSchema, folder: ModelFolder) -> DataFrame:
    """Cross-validate the candidates on the training set, then test and save only the best one."""
    examples = materialize_examples(star)
    cv_errors = materialize(cross_validated_errors(examples), "errors")
    best_candidate = cv_errors.orderBy("cv_mae", "candidate").first()["candidate"]

    model = build_training_set(examples).fit(candidate_estimators()[best_candidate])
    test_metrics = model.transform(held_out(examples)).agg(
        F.count("*"), metrics.mae(BASELINE_COL), metrics.mae(PREDICTION_COL)
    )
    test_rows, baseline_mae, test_mae = map(F.lit, test_metrics.first())
    is_best = F.col("candidate") == best_candidate
    comparison = cv_errors.select(
        "candidate",
        "train_rows",
        test_rows.cast("bigint").alias("test_rows"),
        baseline_mae.cast("double").alias("baseline_mae"),
        "cv_mae",
        is_best.alias("chosen"),
        F.when(is_best, test_mae.cast("double")).alias("test_mae"),
    )
    folder.save(model)
    return folder.save_metrics(comparison)


def cross_validated_errors(examples: DataFrame) -> DataFrame:
    """Return each candidate's MAE over out-of-fold predictions for all training rows."""
    spark = examples.sparkSession
    train = examples.filter(~is_test())
    fold_id = F.pmod(F.xxhash64("order_id"), NUM_FOLDS)

    def predict_fold(fold: int) -> DataFrame:
        training_set = build_training_set(train.filter(fold_id != fold))
        fit_tasks = {
            name: partial(training_set.fit, estimator)
            for name, estimator in candidate_estimators().items()
        }
        return union_all(
            predict(model, train.filter(fold_id == fold)).withColumn(
                "candidate", F.lit(name)
            )
            for name, model in run_concurrently(spark, fit_tasks).items()
        )

    fold_tasks = {
        f"fold {fold}": partial(predict_fold, fold) for fold in range(NUM_FOLDS)
    }
    predictions = union_all(run_concurrently(spark, fold_tasks).values())
    return predictions.groupBy("candidate").agg(
        F.count("*").alias("train_rows"), metrics.mae(PREDICTION_COL).alias("cv_mae")
    )
