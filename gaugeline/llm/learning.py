"""Bounded sampling of labelled documents, and logistic regression on the samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64, zeroifnull

_NEWTON_STEPS = 50


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def sample_ids_by_label(
    labels: DataFrame, per_class: int
) -> tuple[list[list[int]], float]:
    """Return up to ``per_class`` ids for each ``label`` (0 and 1), and the overall positive rate.

    Ids are sampled and ordered by hash. Rows with a null id or label are not sampled, and an id
    with both labels is treated as positive.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    negatives, positives = (
        valid_labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    sample = (
        negatives.union(positives).withColumn("hash", xxhash64("doc_id")).toPandas()
    )
    sample = sample.sort_values("hash")
    (positive_rate,) = (
        labels.where(col("label").isin(0, 1)).agg(zeroifnull(avg("label"))).first()
    )
    return [
        sample.doc_id[sample.label == label].tolist() for label in (0, 1)
    ], positive_rate


def filter_by_ids(docs: DataFrame, ids: list[int]) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the given ids, which must be few enough to broadcast."""
    ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64())})
    )
    return docs.select("doc_id", "text").join(broadcast(ids_df), "doc_id", "semi")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -values))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights minimising logistic loss plus ``penalty / 2`` times their squared L2 norm."""
    signs = 2.0 * labels - 1.0

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0.0, -signs * (features @ weights)).sum()
        return log_loss + penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + penalty * weights
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if np.abs(step).max() < 1e-6:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
