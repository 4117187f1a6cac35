"""The delivery-time model: a random forest on distance and the driver's age, rating and vehicle."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.ml.examples import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SEED,
    materialize_examples,
)
from doorstep.ml.features import category_counts, index_column
from doorstep.ml.leaf_tables import MAX_DEPTH, LeafTables
from doorstep.ml.metrics import PREDICTION_COL, held_out, metrics_by_distance
from doorstep.ml.training import build_training_set
from doorstep.session import run_concurrently
from doorstep.sources.parquet import read_parquet, write_parquet
from doorstep.sources.scratch import materialize
from doorstep.warehouse.star import StarSchema

log = logging.getLogger(__name__)

NUM_TREES = 200

_IMPORTANCE_SCHEMA = schemas.schema(
    feature=schemas.TEXT, importance=schemas.DOUBLE, importance_rank=schemas.INT
)


def forest(trees: int = NUM_TREES) -> RandomForestRegressor:
    """Create the random forest regressor.

    Feature subsampling is disabled: with so few features, omitting distance would only add noise.
    """
    return RandomForestRegressor(
        labelCol=LABEL,
        predictionCol=PREDICTION_COL,
        numTrees=trees,
        seed=SEED,
        featureSubsetStrategy="all",
        maxDepth=6,
        maxBins=48,
    )


@dataclass(frozen=True)
class ModelFolder:
    """A directory containing a saved model, its categorical encoding and its holdout metrics."""

    path: str

    def save(self, model: PipelineModel) -> None:
        model.write().overwrite().save(f"{self.path}/model")

    def save_metrics(self, metrics: DataFrame) -> DataFrame:
        """Write and log a small metrics DataFrame, and return the saved copy."""
        write_parquet(metrics, f"{self.path}/metrics", "overwrite")
        saved_metrics = read_parquet(
            metrics.sparkSession, metrics.schema, f"{self.path}/metrics"
        )
        for row in saved_metrics.collect():
            log.info("%s: %s", self.path, row.asDict())
        return saved_metrics

    def load(self) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/model")


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its test set predictions and saved metrics."""

    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame


def fit_forest(
    examples: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES
) -> PipelineModel:
    """Fit the random forest on the training split of ``examples``."""
    return build_training_set(examples, categorical).fit_forest(forest())


def run_training(star: StarSchema, folder: ModelFolder) -> TrainingResult:
    """Fit the forest on star schema examples, evaluate it against a mean baseline, and save it."""
    examples = materialize_examples(star)
    model = fit_forest(examples)

    def evaluate() -> TrainingResult:
        predictions = materialize(predict(model, held_out(examples)), "predictions")
        return TrainingResult(
            model, predictions, folder.save_metrics(metrics_by_distance(predictions))
        )

    steps = {"save": lambda: folder.save(model), "evaluate": evaluate}
    return run_concurrently(examples.sparkSession, steps)["evaluate"]


def predict(
    model: PipelineModel,
    rows: DataFrame,
    name: str = PREDICTION_COL,
    where: Column | bool = True,
) -> DataFrame:
    """Add a prediction column to a batch or streaming DataFrame in a single pass.

    Rows that don't match ``where`` are scored with placeholder values and get a null prediction.
    """
    should_score = F.lit(where)
    inputs = rows.select(
        F.struct("*").alias("row"),
        should_score.alias("wanted"),
        *category_counts(model),
        *[
            F.when(should_score, F.col(c)).otherwise(0).alias(c)
            for c in NUMERIC_FEATURES
        ],
    )
    prediction = F.when(F.col("wanted"), F.col(PREDICTION_COL)).alias(name)
    return _transform(model, inputs).select("row.*", prediction)


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank features by their share of the forest's impurity reduction.

    One-hot columns are summed per feature. If the forest has no splits, importances are uniform.
    """
    categories = category_counts(model)
    one_hot = [column for column, count in categories.items() for _ in range(count)]
    importances = model.stages[-1].featureImportances.toArray().tolist()

    totals = dict.fromkeys([*CATEGORICAL_FEATURES, *categories, *NUMERIC_FEATURES], 0.0)
    for feature, importance in zip(
        [*one_hot, *NUMERIC_FEATURES], importances, strict=True
    ):
        totals[feature] += importance
    if not any(totals.values()):
        totals = dict.fromkeys(totals, 1 / len(totals))

    ranked = sorted(totals, key=lambda feature: (-totals[feature], feature))
    columns = [
        ranked,
        [totals[feature] for feature in ranked],
        range(1, len(ranked) + 1),
    ]
    return spark.createDataFrame(
        pa.table(columns, names=_IMPORTANCE_SCHEMA.names), _IMPORTANCE_SCHEMA
    )


def _transform(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows like ``model.transform``, using leaf lookup tables for shallow forests."""
    *encoder_stages, predictor = model.stages
    if (
        not isinstance(predictor, RandomForestRegressionModel)
        or predictor.getMaxDepth() > MAX_DEPTH
    ):
        return model.transform(rows)
    categories = category_counts(model)
    tables = LeafTables(
        predictor.toDebugString, list(categories.values()), len(NUMERIC_FEATURES)
    )

    @F.pandas_udf("double")
    def forest_mean(*columns: pd.Series) -> pd.Series:
        return pd.Series(tables.predict([column.to_numpy(float) for column in columns]))

    prediction = forest_mean(*map(index_column, categories), *NUMERIC_FEATURES)
    return (
        PipelineModel(encoder_stages)
        .transform(rows)
        .withColumn(PREDICTION_COL, prediction)
    )
