"""Detect feature drift between the training data and the orders being scored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.structs import explode_structs
from doorstep.ml.examples import CATEGORICAL_FEATURES

_BIN_WIDTHS = {"distance_km": 2.0, "driver_age": 5.0, "driver_rating": 0.25}
# Added to every bin count to keep the PSI finite when a bin is empty in one dataset.
_SMOOTHING = 0.5
# Conventional PSI threshold for a significant distribution shift.
PSI_DRIFT_THRESHOLD = 0.2


def feature_drift(train: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) for ``current`` against ``train``.

    PSI is the sum over bins of ``(p - q) * ln(p / q)``. The dataset totals cancel out of the
    logarithm, so it can be computed from plain sums regardless of the number of bins.
    """
    binned = _bin_features(train, is_train=True).union(
        _bin_features(current, is_train=False)
    )
    bin_counts = binned.groupBy("feature", "bin").agg(
        F.count_if("is_train").alias("train"),
        F.count_if(~F.col("is_train")).alias("current"),
    )
    train_count = F.col("train") + _SMOOTHING
    current_count = F.col("current") + _SMOOTHING

    def mean_log_ratio(weight: Column) -> Column:
        return F.sum(weight * F.log(current_count / train_count)) / F.sum(weight)

    feature_psi = bin_counts.groupBy("feature").agg(
        F.sum("train").alias("train_rows"),
        F.sum("current").alias("current_rows"),
        (mean_log_ratio(current_count) - mean_log_ratio(train_count)).alias(
            "stability_index"
        ),
    )
    return feature_psi.withColumn(
        "drifted", F.col("stability_index") > PSI_DRIFT_THRESHOLD
    )


def _bin_features(df: DataFrame, is_train: bool) -> DataFrame:
    bins = {name: F.floor(F.col(name) / width) for name, width in _BIN_WIDTHS.items()}
    bins |= {name: F.col(name) for name in CATEGORICAL_FEATURES}
    features = [
        F.struct(F.lit(name).alias("feature"), value.cast("string").alias("bin"))
        for name, value in bins.items()
    ]
    return df.select(explode_structs(features), F.lit(is_train).alias("is_train"))
