"""Level-wise, histogram-based random forest regression for large or high-cardinality data.

Spark ML stores a bootstrap count per row and tree, and scans every one-hot entry for each.
Here, rows with identical bins are pre-aggregated into cells, which update only their own category.
The algorithm is the same: each tree uses its own bootstrap sample and splits on the quantile or
category with the largest variance reduction. The result is a standard Spark ML model.
"""

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.ml import bagging
from doorstep.operators.ranking import first_per_group
from doorstep.sources.scratch import scratch_folder, scratch_scope

_TASKS_PER_CORE = 2
_MAX_ROWS_PER_TASK = 2_000_000

# Relative differences between means below this tolerance are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9

_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""
_NO_SPLIT = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
_LEAF = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": _NO_SPLIT}


def fit_large_forest(
    rows: DataFrame,
    categorical: Mapping[str, int],
    numeric: Sequence[str],
    settings: RandomForestRegressor,
) -> RandomForestRegressionModel:
    """Fit a forest on all ``rows``. The model expects one-hot categories, then numeric features.

    ``categorical`` maps each category index column to its cardinality. ``settings`` supplies the
    column names, tree count, max depth, max bins and seed; every split considers all features.
    Sampling is based on row position, so ``rows`` must be deterministically partitioned and
    ordered, with bounded partition sizes.
    """
    label = F.col(settings.getLabelCol()).cast("double").alias("label")
    row_id = F.monotonically_increasing_id().alias("row_no")
    with _cached(rows.select(*numeric, *categorical, row_id, label)) as indexed:
        thresholds, row_count = _thresholds(
            indexed.select(*numeric), settings.getMaxBins()
        )
        bin_exprs = {name: F.col(name).cast("int") for name in categorical}
        bin_exprs |= {
            name: F.expr(_bin_index_sql(name, edges))
            for name, edges in zip(numeric, thresholds)
        }
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            num_cores * _TASKS_PER_CORE, row_count // _MAX_ROWS_PER_TASK
        )
        # Range partitioning co-locates similar rows; row_no spreads skewed keys across partitions.
        # Sorting by one hash is faster than by several columns, and collisions only fragment cells.
        binned = (
            indexed.withColumns(bin_exprs)
            .repartitionByRange(num_partitions, *numeric, *categorical, "row_no")
            .sortWithinPartitions(F.xxhash64(*numeric, *categorical))
            .select(*categorical, *numeric, "row_no", "label")
        )
        aggregate_cells = partial(
            bagging.fold_cells, settings.getNumTrees(), settings.getSeed()
        )
        with _cached(binned.mapInArrow(aggregate_cells, bagging.CELL_SCHEMA)) as cells:
            levels = list(_grow_levels(cells, len(categorical), settings))

    cardinalities = list(categorical.values())
    nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id in range(settings.getNumTrees())
        for node in _serialize_tree_nodes(tree_id, levels, cardinalities, thresholds)
    ]
    return _to_spark_model(
        rows.sparkSession, nodes, sum(cardinalities) + len(numeric), settings
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _thresholds(numeric_df: DataFrame, max_bins: int) -> tuple[list[list[float]], int]:
    """Return each column's split thresholds (midpoints between values) and the row count."""
    summaries = numeric_df.mapInArrow(bagging.summarize, bagging.SUMMARY_SCHEMA)
    merged = (
        summaries.groupBy("feature", "value").sum("rows").toArrow().sort_by("value")
    )
    features, values, counts = (column.to_numpy() for column in merged.columns)
    thresholds = []
    for feature in range(len(numeric_df.columns)):
        half_values = values[features == feature] / 2
        boundaries = bagging.equal_frequency_boundaries(
            counts[features == feature], max_bins
        )[:-1]
        thresholds.append(
            (half_values[boundaries] + half_values[boundaries + 1]).tolist()
        )
    return thresholds, int(counts[features == 0].sum())


def _bin_index_sql(column: str, thresholds: Sequence[float], offset: int = 0) -> str:
    """Build a binary search in SQL that counts the ``thresholds`` below the column's value."""
    if not thresholds:
        return str(offset)
    middle = len(thresholds) // 2
    lower_sql = _bin_index_sql(column, thresholds[:middle], offset)
    upper_sql = _bin_index_sql(column, thresholds[middle + 1 :], offset + middle + 1)
    return f"if({column} <= {thresholds[middle]!r}D, {lower_sql}, {upper_sql})"


def _grow_levels(
    cells: DataFrame, categorical: int, settings: RandomForestRegressor
) -> Iterator[dict[int, Row]]:
    """Yield each level's best splits by node, scanning the cells once per level for all trees."""
    num_trees, routes = settings.getNumTrees(), []
    for depth in range(settings.getMaxDepth()):
        build_histograms = partial(
            bagging.histograms, num_trees, settings.getSeed(), tuple(routes)
        )
        histograms = cells.mapInArrow(build_histograms, bagging.HISTOGRAM_SCHEMA)
        best_splits = _find_best_splits(
            histograms, F.col("feature") < categorical
        ).collect()
        yield {split.node: split for split in best_splits}

        if not (valid_splits := [split for split in best_splits if split.gain]):
            return
        routes.append(np.zeros((3, num_trees << depth), np.int32))
        for split in valid_splits:
            first_bin = split.bin if split.feature < categorical else 0
            routes[-1][:, split.node] = split.feature, first_bin, split.bin


def _find_best_splits(histograms: DataFrame, is_categorical: Column) -> DataFrame:
    """Return each node's best split, with node and left-child stats and ``gain`` (null if none)."""
    bins = histograms.repartition("node").groupBy("node", "feature", "bin")
    feature_window = Window.partitionBy("node", "feature")

    def left_child_stat(name: str) -> Column:
        cumulative_sum = F.sum(name).over(feature_window.orderBy("bin"))
        return F.when(is_categorical, F.col(name)).otherwise(cumulative_sum)

    splits = bins.agg(
        *[F.sum(name).alias(name) for name in bagging.STAT_COLUMNS]
    ).select(
        "node",
        "feature",
        "bin",
        F.array(
            *[F.sum(name).over(feature_window) for name in bagging.STAT_COLUMNS]
        ).alias("whole"),
        F.array(*map(left_child_stat, bagging.STAT_COLUMNS)).alias("left"),
    )
    parent, left = F.col("whole"), F.col("left")
    left_frac = left[0] / parent[0]
    left_mean = left[1] / left[0]
    delta = F.abs(left_mean - F.try_divide(parent[1] - left[1], parent[0] - left[0]))
    gain = F.when(
        delta > _ROUNDING_TOLERANCE * F.abs(left_mean),
        left_frac * (1 - left_frac) * delta * delta,
    )
    # Rank in single precision so that equally good splits tie regardless of summation order.
    sort_order = [F.col("gain").cast("float").desc(), "feature", "bin"]
    return first_per_group(splits.withColumn("gain", gain), ["node"], sort_order)


def _serialize_tree_nodes(
    tree_id: int,
    levels: Sequence[Mapping[int, Row]],
    cardinalities: Sequence[int],
    thresholds: Sequence[Sequence[float]],
) -> Iterator[dict]:
    """Yield one tree's nodes in Spark ML's persistence format, in breadth-first order."""
    queue = [(0, tree_id, levels[0][tree_id].whole)]
    for node_id, (depth, node, stats) in enumerate(queue):
        sample_count, label_sum, label_sq_sum = stats
        mean = label_sum / sample_count
        node_data = {
            "id": node_id,
            "prediction": mean,
            "impurity": max(label_sq_sum / sample_count - mean * mean, 0.0),
            "impurityStats": stats,
            "rawCount": int(sample_count),
            **_LEAF,
        }
        if depth < len(levels) and (split := levels[depth][node]).gain:
            if (numeric_index := split.feature - len(cardinalities)) < 0:
                split_values = sum(cardinalities[: split.feature]) + split.bin, [1.0], 2
            else:
                split_values = (
                    sum(cardinalities) + numeric_index,
                    [thresholds[numeric_index][split.bin]],
                    -1,
                )
            node_data |= {
                "gain": split.gain,
                "split": dict(zip(_NO_SPLIT, split_values, strict=True)),
            }
            node_data |= {"leftChild": len(queue), "rightChild": len(queue) + 1}
            right_stats = [
                parent - left
                for parent, left in zip(split.whole, split.left, strict=True)
            ]
            queue += [
                (depth + 1, 2 * node, split.left),
                (depth + 1, 2 * node + 1, right_stats),
            ]
        yield node_data


def _to_spark_model(
    spark: SparkSession,
    nodes: list[dict],
    features: int,
    settings: RandomForestRegressor,
) -> RandomForestRegressionModel:
    """Write the trees in Spark ML's format and load them, its only way to accept prebuilt trees."""
    forest_metadata = {
        "class": "org.apache.spark.ml.regression.RandomForestRegressionModel",
        "timestamp": time.time_ns() // 10**6,
        "sparkVersion": spark.version,
        "uid": settings.uid,
        "paramMap": {
            param.name: value for param, value in settings.extractParamMap().items()
        },
        "defaultParamMap": {},
        "numFeatures": features,
        "numTrees": settings.getNumTrees(),
    }
    tree_metadata = {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
        "paramMap": {},
    }
    trees_df = spark.range(settings.getNumTrees(), numPartitions=1).select(
        F.col("id").cast("int").alias("treeID"),
        F.lit(json.dumps(forest_metadata | tree_metadata)).alias("metadata"),
        F.lit(1.0).alias("weights"),
    )
    with scratch_scope():
        path = scratch_folder(spark, "forest")
        metadata_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(forest_metadata))
        )
        metadata_df.write.text(f"{path}/metadata")
        trees_df.write.parquet(f"{path}/treesMetadata")
        nodes_df = spark.createDataFrame(
            pa.Table.from_pylist(nodes), _SAVED_NODE_SCHEMA
        )
        nodes_df.write.parquet(f"{path}/data")
        return RandomForestRegressionModel.load(path)
