"""Fit any Spark ML estimator, together with its feature encoding, on all training rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from doorstep.functions.numbers import is_finite
from doorstep.ml.examples import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, is_test
from doorstep.ml.features import (
    FEATURES_COL,
    category_counts,
    fit_encoder,
    index_column,
)
from doorstep.ml.large_forest import fit_large_forest

_MIN_TASKS = 8
_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 250_000

# Limit on rows times vector size for Spark ML's built-in forest, whose per-tree cost scales with it.
_MAX_SMALL_FOREST_ENTRIES = 1_000_000


class NoTrainingRowsError(ValueError):
    """Raised when there are too few training rows to fit a model."""


@dataclass(frozen=True)
class TrainingSet:
    """Training rows and the feature encoder fitted on them."""

    rows: DataFrame
    encoder: PipelineModel
    row_count: int

    def fit(self, estimator: Estimator) -> PipelineModel:
        encoded = self.encoder.transform(self.rows).select(
            FEATURES_COL, estimator.getLabelCol()
        )
        encoded.persist()
        try:
            return PipelineModel([*self.encoder.stages, estimator.fit(encoded)])
        finally:
            encoded.unpersist()

    def fit_forest(self, forest: RandomForestRegressor) -> PipelineModel:
        """Like :meth:`fit`, but scales to large inputs. The forest must not use feature subsampling."""
        cardinalities = {
            index_column(name): n for name, n in category_counts(self.encoder).items()
        }
        num_entries = self.row_count * (
            sum(cardinalities.values()) + len(NUMERIC_FEATURES)
        )
        if num_entries <= _MAX_SMALL_FOREST_ENTRIES:
            return self.fit(forest)
        model = fit_large_forest(
            self.encoder.transform(self.rows), cardinalities, NUMERIC_FEATURES, forest
        )
        return PipelineModel([*self.encoder.stages, model])


def build_training_set(
    examples: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
    label: str = LABEL,
) -> TrainingSet:
    """Select the ``train`` split and fit an encoder on all its categories. Test rows are never used."""
    numeric_cols = [*NUMERIC_FEATURES, label]
    train = examples.filter(~is_test()).select(
        "order_id", *categorical_cols, *numeric_cols
    )
    for name in numeric_cols:
        train = train.filter(is_finite(name))
    combinations = train.groupBy(*categorical_cols).count().collect()
    row_count = sum(row["count"] for row in combinations)
    if row_count < 2:
        raise NoTrainingRowsError("the examples have fewer than two training rows")

    categories = {
        name: sorted({row[name] for row in combinations}) for name in categorical_cols
    }
    rows = repartition_deterministically(train, row_count, train.columns)
    return TrainingSet(rows, fit_encoder(train, categories), row_count)


def repartition_deterministically(
    rows: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition evenly and sort, so that partitioning and row order depend only on the data.

    Estimators draw random numbers per partition and in row order, so this makes a given seed
    produce the same model on any cluster.
    """
    num_partitions = max(
        min(_MIN_TASKS, math.ceil(row_count / _MIN_ROWS_PER_TASK)),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )
    return rows.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
