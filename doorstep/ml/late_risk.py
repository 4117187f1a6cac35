"""Predict the probability of a late delivery from features available at pick-up."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.ml.eta import ModelFolder, TrainingResult
from doorstep.ml.examples import is_test, materialize_examples
from doorstep.ml.metrics import train_scalar_subquery
from doorstep.ml.training import build_training_set
from doorstep.warehouse.star import StarSchema

_LABEL = "late"


def run_late_risk_training(star: StarSchema, folder: ModelFolder) -> TrainingResult:
    """Fit and save a logistic regression, and evaluate its ROC AUC and Brier score on test rows."""
    labelled = materialize_examples(star).dropna(subset="is_late")
    examples = labelled.withColumn(_LABEL, F.col("is_late").cast("double"))
    estimator = LogisticRegression(labelCol=_LABEL, regParam=1e-3, tol=1e-4)
    folder.save(build_training_set(examples, label=_LABEL).fit(estimator))
    # Reload to drop the training summary: it holds the session, which Spark 4.1 can't always serialize.
    model = folder.load()

    predictions = with_late_risk(model, examples.filter(is_test())).withColumn(
        "base_rate", train_scalar_subquery(examples, F.avg(_LABEL))
    )
    evaluator = BinaryClassificationEvaluator(
        labelCol=_LABEL, rawPredictionCol="late_probability"
    )
    test_metrics = predictions.agg(
        F.count("*").alias("test_rows"),
        F.lit(evaluator.evaluate(predictions)).alias("area_under_roc"),
        _brier_score("late_probability").alias("brier_score"),
        _brier_score("base_rate").alias("base_rate_brier_score"),
    )
    return TrainingResult(model, predictions, folder.save_metrics(test_metrics))


def with_late_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``late_probability``. Every input row must have all four features."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(
        *df.columns, probability.alias("late_probability")
    )


def _brier_score(probability_col: str) -> Column:
    return F.avg(F.pow(F.col(probability_col) - F.col(_LABEL), 2))
