"""Scalability tests for physical plans and data skew handling."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, spark_partition_id, when

from gaugeline.operators.baselines import BaselineScorer
from gaugeline.operators.coincidence import find_linked_device_groups
from gaugeline.operators.components import connected_components
from gaugeline.operators.groups import TASK_ROWS_SETTING
from gaugeline.operators.ordered import BLOCK_COLUMN, OrderedGroups
from gaugeline.operators.ranks import compute_exact_quantiles, with_medians
from gaugeline.operators.relational import (
    BROADCAST_BYTES_SETTING,
    join_summaries,
    materialise_for_join,
    with_group_summary,
)
from gaugeline.plans.catalog import QUERIES
from gaugeline.plans.inputs import read_known_device_alerts
from gaugeline.session import SHARED_FOLDER_SETTING
from gaugeline.settings import DEVICE_CHART
from gaugeline.sources.folders import range_partition_and_sort
from gaugeline.sources.metrics_store import STORE_SCHEMA, to_store_rows
from gaugeline.streaming.combiner import combine_map_side
from tests import brute_force
from tests.compare import assert_same_rows, to_pandas
from tests.small_tables import at, to_sorted_tuples, table

ROWS, HOT_ROWS = 30_000, 10_000


@pytest.fixture
def plan_of(session, datasets, capsys):
    def explain(query_name):
        QUERIES[query_name](session, datasets["sf0.001"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(session):
    """Return a DataFrame with a third of its rows on key 0; configure Spark to treat it as large."""
    for key, value in {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        TASK_ROWS_SETTING: "2000",
    }.items():
        session.conf.set(key, value)
    key = when(col("id") % 3 == 0, 0).otherwise(1 + col("id") % 500)
    return session.range(ROWS, numPartitions=8).withColumn("key", key)


def max_rows_per_task(df):
    partition_ids = df.select("*", spark_partition_id().alias("task")).toPandas().task
    return partition_ids.value_counts().max()


def test_window_scores_push_down_filters_and_avoid_python_udfs(plan_of):
    plan = plan_of("reading_window_scores")
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert pushed_filters
    assert all("IsNotNull(metric_value)" in filters for filters in pushed_filters)
    assert "received_at" not in "".join(re.findall(r"ReadSchema: .*", plan))
    assert not re.search(
        r"Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_payload_is_parsed_once_for_multiple_predicates(plan_of):
    assert plan_of("payload_fate_report").count("from_json") == 1


def test_range_read_pushes_down_metric_and_time_filters(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", plan_of("metrics_store_range_read")
    )
    assert "EqualTo(metric_name,temperature)" in pushed_filters
    assert "GreaterThanOrEqual(event_time" in pushed_filters
    assert "LessThan(event_time" in pushed_filters


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_alerting_devices"))


def test_median_and_mad_share_one_shuffle_for_small_groups(plan_of):
    assert plan_of("robust_zscore_outliers").count("hashpartitioning") == 1


def test_group_summary_join_splits_hot_key_across_tasks(skewed):
    assert (
        max_rows_per_task(with_group_summary(skewed, ("key",), mean=avg("id")))
        < HOT_ROWS / 2
    )


@pytest.mark.parametrize("baselines", [BaselineScorer.of, BaselineScorer.stored])
def test_scoring_splits_hot_minute_across_tasks_without_aqe_skew_join(
    skewed, baselines
):
    skewed.sparkSession.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    skewed.sparkSession.conf.set(BROADCAST_BYTES_SETTING, "0")
    readings_df = skewed.selectExpr(
        "id AS reading_id",
        "string(key) AS device_id",
        "'heat' AS metric_name",
        "timestamp_seconds(60 * key) AS event_time",
        "double(key) AS metric_value",
    )
    scored_df = baselines(readings_df, DEVICE_CHART).score_in_newest_window(readings_df)
    assert max_rows_per_task(scored_df) < HOT_ROWS / 2
    assert scored_df.where("moving_avg = metric_value").count() == ROWS


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(10, True), (1000, False)])
def test_summaries_are_broadcast_based_on_measured_size(
    skewed, capsys, name_length, is_broadcast
):
    skewed.sparkSession.conf.set(BROADCAST_BYTES_SETTING, "100000")
    names_df = skewed.select("key", lit("x" * name_length).alias("name")).distinct()
    join_summaries(skewed, materialise_for_join(names_df), ("key",)).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_range_partitioning_splits_duplicate_rows_across_tasks(skewed):
    assert (
        max_rows_per_task(range_partition_and_sort(skewed.select("key"), "key"))
        < HOT_ROWS / 2
    )


def test_map_side_combine_emits_one_hot_key_row_per_input_batch(skewed):
    combined_df = combine_map_side(skewed, ("key",), ids=("id", "list")).where(
        "key = 0"
    )
    sizes = [
        size
        for (size,) in to_sorted_tuples(combined_df.select(F.size("ids").alias("size")))
    ]
    assert (len(sizes), sum(sizes)) == (8, HOT_ROWS)


def test_lags_and_running_sums_are_correct_across_blocks(skewed):
    groups = OrderedGroups(skewed, ("key",), ("id",))
    assert (
        groups.rows.groupBy("key", BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
        <= 2000
    )
    hot_key_ids = range(0, ROWS, 3)
    lags_df = groups.with_lags("id", ["before", "earlier"]).rejoined().where("key = 0")
    assert to_sorted_tuples(lags_df, "id", "earlier") == [
        (n, n - 6 if n >= 6 else None) for n in hot_key_ids
    ]
    sums_df = groups.with_running(total=(F.sum, col("id"))).where("key = 0")
    assert to_sorted_tuples(sums_df, "id", "total") == [
        (n, n * (n + 3) // 6) for n in hot_key_ids
    ]


def test_order_statistics_are_exact_for_large_groups(skewed):
    values_df = skewed.withColumn("value", floor(col("id") / 30))
    abs_deviation = F.abs(col("value") - col("median"))
    medians_df = with_medians(
        values_df, ("key",), "id", median=col("value"), mad=abs_deviation
    )
    assert set(to_sorted_tuples(medians_df.where("key = 0"), "median", "mad")) == {
        (499.5, 250)
    }
    quantiles_df = compute_exact_quantiles(
        values_df, ("key",), "value", "id", low=0.0001, high=0.99
    )
    assert to_sorted_tuples(quantiles_df.where("key = 0")) == [(0, 0, 989)]


@pytest.fixture
def shared(session, tmp_path):
    """Configure and return a shared folder isolated to this test's session."""
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    return tmp_path


def test_long_chain_forms_one_component_and_intermediate_files_are_deleted(
    session, shared
):
    def permute_id(node_id):
        return node_id * 37 % 101

    edges_df = session.range(100).select(
        permute_id(col("id")), permute_id(col("id") + 1)
    )
    assert to_sorted_tuples(connected_components(edges_df.toDF("a", "b"))) == [
        (n, 0) for n in range(1, 101)
    ]
    assert len({path.parent for path in shared.rglob("*.parquet")}) == 1


def test_device_pairs_are_not_materialised_for_many_distinct_alert_histories(
    session, shared
):
    rng = random.Random(0)
    minutes = [at(1440 * day + minute) for day in range(6) for minute in range(6)]
    rows = [
        (f"d{device}", time)
        for device in range(2100)
        for time in rng.sample(minutes, 4)
    ]
    alerts_df = table(session, "device_id string, event_time timestamp", rows)
    expected = brute_force.linked_groups(to_pandas(alerts_df))
    assert_same_rows(find_linked_device_groups(alerts_df), expected)
    stored_row_count = sum(
        pq.read_metadata(path).num_rows for path in shared.rglob("*.parquet")
    )
    assert stored_row_count < 8 * len(rows) < expected.links.sum() / 2


def test_device_groups_are_independent_of_hot_minute_threshold(session, datasets):
    alerts_df = read_known_device_alerts(session, datasets["awkward"])
    expected = brute_force.linked_groups(to_pandas(alerts_df))
    assert_same_rows(find_linked_device_groups(alerts_df, quiet_devices=2), expected)


def test_store_row_deduplication_sorts_by_event_time_first(session, capsys):
    scored_rows = [
        (at(), "mill", "heat", float(version), 0.0, 0.0, 0.0, 0, version)
        for version in (1, 2)
    ]
    store_df = to_store_rows(
        table(session, f"{STORE_SCHEMA}, version int", scored_rows), "version"
    )
    store_df.explain()
    assert set(re.findall(r"Sort \[(\w+)", capsys.readouterr().out)) == {"event_time"}
    assert to_sorted_tuples(store_df, "metric_value") == [(2.0,)]
