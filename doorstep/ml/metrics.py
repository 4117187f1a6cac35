"""Holdout metrics for delivery-time predictions. A metric is null if there are too few rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.structs import aggregate_to_rows
from doorstep.functions.trips import rule_of_thumb_minutes
from doorstep.ml.examples import LABEL, is_test

PREDICTION_COL = "predicted_min"
BASELINE_COL = "baseline_min"

# Exclusive upper bound of each distance band, in km; longer trips are "long".
_DISTANCE_BANDS = {"short": 5, "medium": 10}


def mae(prediction: Column | str) -> Column:
    return F.avg(F.abs(_error(prediction)))


def rmse(prediction: Column | str) -> Column:
    return F.sqrt(_mean_squared_error(prediction))


def r2(prediction: Column | str) -> Column:
    return 1 - F.try_divide(_mean_squared_error(prediction), F.var_pop(LABEL))


def regression_metrics(prediction: Column | str) -> list[Column]:
    """Return aggregates for ``mae``, ``rmse``, ``r2`` and ``improvement_pct`` over the mean baseline."""
    improvement = F.try_divide(
        100 * (mae(BASELINE_COL) - mae(prediction)), mae(BASELINE_COL)
    )
    return [
        mae(prediction).alias("mae"),
        rmse(prediction).alias("rmse"),
        r2(prediction).alias("r2"),
        improvement.alias("improvement_pct"),
    ]


def baseline_errors() -> list[Column]:
    return [
        mae(BASELINE_COL).alias("baseline_mae"),
        rmse(BASELINE_COL).alias("baseline_rmse"),
    ]


def train_scalar_subquery(examples: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over the training split as a scalar subquery."""
    return examples.filter(~is_test()).agg(aggregate).scalar()


def held_out(examples: DataFrame) -> DataFrame:
    """Return the test rows, with the mean training label as ``baseline_min``."""
    return examples.filter(is_test()).withColumn(
        BASELINE_COL, train_scalar_subquery(examples, F.avg(LABEL))
    )


def baseline_metrics(examples: DataFrame) -> DataFrame:
    """Return test metrics for the two baselines: the training mean and the rule of thumb."""
    baselines = {
        "train_mean": F.col(BASELINE_COL),
        "speed_rule": rule_of_thumb_minutes(F.col("distance_km")),
    }
    metric_structs = [
        F.struct(
            F.lit(name).alias("baseline"),
            F.count("*").alias("test_rows"),
            *regression_metrics(prediction)
        )
        for name, prediction in baselines.items()
    ]
    test_metrics = aggregate_to_rows(held_out(examples), metric_structs)
    train_rows = train_scalar_subquery(examples, F.count("*")).alias("train_rows")
    return test_metrics.select(
        "baseline", train_rows, *test_metrics.drop("baseline").columns
    )


def metrics_by_distance(predictions: DataFrame) -> DataFrame:
    """Compare the model with the mean baseline, over ``all`` test rows and per distance band."""
    band_exprs = [
        F.when(F.col("distance_km") < km, name) for name, km in _DISTANCE_BANDS.items()
    ]
    segments = F.array(F.lit("all"), F.coalesce(*band_exprs, F.lit("long")))
    return (
        predictions.withColumn("segment", F.explode(segments))
        .groupBy("segment")
        .agg(
            F.count("*").alias("test_rows"),
            *baseline_errors(),
            *regression_metrics(PREDICTION_COL)
        )
    )


def _error(prediction: Column | str) -> Column:
    return F.try_subtract(prediction, LABEL)


def _mean_squared_error(prediction: Column | str) -> Column:
    return F.avg(F.pow(_error(prediction), 2))
