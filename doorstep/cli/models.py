"""Commands for model training and scoring."""

from argparse import Namespace

from pyspark.sql import SparkSession

from doorstep.cli.options import (
    LAKE_OPTION,
    OUTPUT_OPTION,
    SUBSCRIPTION_OPTIONS,
    WAREHOUSE_OPTION,
    CommandGroup,
    option,
    save_or_show,
    subscription_from_args,
)
from doorstep.lake.jobs import read_curated
from doorstep.ml import eta, scoring
from doorstep.ml.late_risk import run_late_risk_training
from doorstep.sources.layers import LakePaths
from doorstep.streaming.subscription import await_all
from doorstep.warehouse.star import Warehouse

commands = CommandGroup()

_MODEL_OPTION = option(
    "--model", "the saved model's folder", required=True, type=eta.ModelFolder
)


@commands.taking(WAREHOUSE_OPTION, _MODEL_OPTION)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit, evaluate and save the delivery-time model."""
    result = eta.run_training(Warehouse(spark, args.warehouse).snapshot(), args.model)
    save_or_show(result.metrics)
    save_or_show(eta.feature_importance(spark, result.model))


@commands.taking(WAREHOUSE_OPTION, _MODEL_OPTION)
def train_late_risk(spark: SparkSession, args: Namespace) -> None:
    """Fit, evaluate and save the late-delivery risk model."""
    star = Warehouse(spark, args.warehouse).snapshot()
    save_or_show(run_late_risk_training(star, args.model).metrics)


@commands.taking(_MODEL_OPTION, LAKE_OPTION, OUTPUT_OPTION)
def score(spark: SparkSession, args: Namespace) -> None:
    """Predict the delivery time of every curated order."""
    scoring.run_batch_scoring(
        args.model, read_curated(spark, LakePaths(args.lake)), args.output
    )


@commands.taking(_MODEL_OPTION, WAREHOUSE_OPTION, *SUBSCRIPTION_OPTIONS, OUTPUT_OPTION)
def score_live(spark: SparkSession, args: Namespace) -> None:
    """Predict the delivery time for each pickup event on the topic."""
    drivers = Warehouse(spark, args.warehouse).snapshot().dim_driver
    subscription = subscription_from_args(spark, args)
    await_all(
        scoring.start_live_scoring(subscription, args.model, drivers, args.output)
    )
