"""K-means clustering of series by noise level and roughness."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, log, row_number

from gaugeline.functions.moments import stddev_of
from gaugeline.operators.control_charts import with_moving_range
from gaugeline.operators.ranks import with_medians
from gaugeline.operators.relational import join_summaries
from gaugeline.session import materialise
from gaugeline.settings import SERIES_KEYS

CLUSTER_FEATURES = ["log_spread", "roughness"]
_MAX_ATTEMPTS = 5


def compute_series_features(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute two dimensionless features for each non-constant series.

    ``log_spread`` is the log ratio of its standard deviation to the median standard deviation for
    its metric. ``roughness`` is its mean moving range divided by its standard deviation.
    """
    stats_df = materialise(
        with_moving_range(readings)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("readings"),
            stddev_of("metric_value").alias("spread"),
            avg("moving_range").alias("mean_step"),
        )
        .filter((col("readings") >= min_readings) & (col("spread") > 0)),
        "series-summaries",
    )
    with_median_df = with_medians(
        stats_df, ("metric_name",), "device_id", usual_spread=col("spread")
    )
    return with_median_df.select(
        *SERIES_KEYS,
        log(col("spread") / col("usual_spread")).alias("log_spread"),
        (col("mean_step") / col("spread")).alias("roughness"),
    )


def assign_clusters(
    features_df: DataFrame, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Add ``cluster_no`` by running k-means to convergence, retrying if any cluster is empty."""
    features_df = materialise(features_df, "series-traits")
    distinct_df = features_df.select(*CLUSTER_FEATURES).distinct()
    if distinct_df.count() <= num_clusters:
        cluster_no = row_number().over(Window.orderBy(*CLUSTER_FEATURES)) - 1
        return join_summaries(
            features_df,
            distinct_df.withColumn("cluster_no", cluster_no),
            CLUSTER_FEATURES,
        )
    assembled_df = VectorAssembler(
        inputCols=CLUSTER_FEATURES, outputCol="features"
    ).transform(features_df)
    k_means = KMeans(k=num_clusters, predictionCol="cluster_no", maxIter=200, tol=1e-6)
    for attempt in range(_MAX_ATTEMPTS):
        model = k_means.setSeed(seed + attempt).fit(assembled_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(assembled_df).drop("features")
