"""Build feature vectors: one-hot encoded categories followed by unscaled numeric features.

Categories not seen in training are encoded as all zeros, so new vehicle types can be scored
without retraining.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.ml.examples import NUMERIC_FEATURES

FEATURES_COL = "features"

_TAGGED_SUFFIX = "_tagged"


def distinct_categories(train: DataFrame, column: str) -> Column:
    """Return an array of the column's distinct training values, sorted by code point."""
    return (
        train.select(column)
        .distinct()
        .agg(F.sort_array(F.collect_list(column)))
        .scalar()
    )


def encode_orders(orders: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``known_vehicle`` and a plain ``features`` array, for consumers outside Spark ML."""
    vehicle = F.col("vehicle_type")
    categories = F.col("categories")
    one_hot = F.transform(
        categories, lambda category: (category == vehicle).cast("double")
    )
    numeric = F.array(*NUMERIC_FEATURES).cast("array<double>")
    return (
        orders.withColumn("categories", distinct_categories(train, "vehicle_type"))
        .withColumn("known_vehicle", F.array_contains(categories, vehicle))
        .withColumn(FEATURES_COL, F.concat(one_hot, numeric))
        .drop("categories")
    )


def index_column(column: str) -> str:
    """Return the name of the column that holds a feature's category indices."""
    return f"{column}_index"


def fit_encoder(
    train: DataFrame, categories: Mapping[str, Sequence[str]]
) -> PipelineModel:
    """Fit the pipeline stages that build the feature vector. They are saved with each model."""
    # Prefix the values: Spark uses them as vector attribute names, which must not be empty.
    tagged_exprs = {
        f"{column}{_TAGGED_SUFFIX}": f"concat('{column}=', {column})"
        for column in categories
    }
    projection = ", ".join(f"{expr} AS {name}" for name, expr in tagged_exprs.items())
    stages = [SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")]
    one_hot_cols = []
    tagged_train = stages[0].transform(train)
    for column, values in categories.items():
        # The indexer assigns unseen values the last index, which the encoder drops.
        labels = [f"{column}={value}" for value in values]
        index_col = index_column(column)
        indexer = StringIndexerModel.from_labels(
            labels, f"{column}{_TAGGED_SUFFIX}", index_col, "keep"
        )
        encoder = OneHotEncoder(inputCol=index_col, outputCol=f"{column}_one_hot")
        stages += [indexer, encoder.fit(indexer.transform(tagged_train))]
        one_hot_cols.append(encoder.getOutputCol())
    assembler = VectorAssembler(
        inputCols=[*one_hot_cols, *NUMERIC_FEATURES], outputCol=FEATURES_COL
    )
    return PipelineModel([*stages, assembler])


def category_counts(model: PipelineModel) -> dict[str, int]:
    """Return the cardinality of each categorical column, in feature vector order."""
    indexers = [
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    ]
    return {
        indexer.getInputCol().removesuffix(_TAGGED_SUFFIX): len(indexer.labels)
        for indexer in indexers
    }
