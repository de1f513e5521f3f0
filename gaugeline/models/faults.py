"""Random forest fault classification, trained on manually labelled readings."""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from gaugeline.models.shapes import SHAPE_FEATURES, compute_shape_features
from gaugeline.operators.relational import cached
from gaugeline.session import materialise

DEFAULT_KIND = "normal"
# The partition count depends only on the row count, so training is reproducible on any cluster.
EXAMPLES_PER_PARTITION = 500_000
MIN_PARTITIONS = 8


def classify_faults(
    readings: DataFrame, labels: DataFrame, is_training: Column, seed: int = 42
) -> DataFrame:
    """Train on labelled readings matching ``is_training`` and classify the non-training readings.

    Returns ``reading_id``, the actual ``fault_kind`` (null if unlabelled) and ``predicted_kind``.
    """
    features_df = materialise(compute_shape_features(readings), "shape-features")
    train_count = readings.where(is_training).count()
    num_partitions = max(
        math.ceil(train_count / EXAMPLES_PER_PARTITION), MIN_PARTITIONS
    )
    train_df = (
        features_df.where(is_training)
        .join(labels.where(col("fault_kind").isNotNull()), "reading_id")
        # Bagging depends on partitioning and row order, so make both deterministic.
        .repartition(num_partitions, "reading_id")
        .sortWithinPartitions("reading_id")
    )
    with cached(train_df):
        predictions_df = _fit_and_predict(
            train_df, features_df.where(~is_training), seed
        )
    labelled_df = predictions_df.join(labels, "reading_id", "left")
    return labelled_df.select("reading_id", "fault_kind", "predicted_kind")


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame, seed: int) -> DataFrame:
    class_counts = dict(
        train_df.groupBy("fault_kind").count().toPandas().itertuples(index=False)
    )
    classes = sorted(class_counts)
    if len(classes) < 2:
        return test_df.withColumn(
            "predicted_kind", lit(min(classes, default=DEFAULT_KIND))
        )

    label = (array_position(lit(classes), col("fault_kind")) - 1).cast("int")
    # Square-root inverse-frequency weights trade off rare-fault recall against overall accuracy.
    class_weights = [
        (max(class_counts.values()) / class_counts[kind]) ** 0.5 for kind in classes
    ]
    weighted_df = train_df.withColumns(
        {"label": label, "weight": get(lit(class_weights), label)}
    )
    # Spark infers at most 100 classes, but accepts any number declared in the column metadata.
    label_metadata = {"type": "nominal", "num_vals": len(classes)}
    weighted_df = weighted_df.withMetadata("label", {"ml_attr": label_metadata})
    assembler = VectorAssembler(inputCols=list(SHAPE_FEATURES), outputCol="features")
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=8, weightCol="weight", seed=seed
    )
    model = classifier.fit(assembler.transform(weighted_df))
    predicted_kind = get(lit(classes), col("prediction").cast("int"))
    return model.transform(assembler.transform(test_df)).withColumn(
        "predicted_kind", predicted_kind
    )
