"""Tests for ML queries: exact checks on deterministic columns, held-out quality on the rest."""

import math
import uuid

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from gaugeline.plans.statements import load_statement
from tests.compare import assert_same_rows, run_sql, select

DATASETS = ("sf0.01", "awkward")


def run_reference_sql(name, result):
    return run_sql(load_statement(name), result.data_dir)


def assert_columns_match(table, expected):
    columns = (
        expected.columns
        if isinstance(expected, pd.DataFrame)
        else expected.column_names
    )
    assert_same_rows(table.select(list(columns)), expected)


def assert_top_five_percent_flagged(pdf):
    threshold = np.sort(pdf.anomaly_score)[math.ceil(0.95 * len(pdf)) - 1]
    assert pdf.anomaly_score.between(0, 1).all()
    assert (pdf.is_iforest_anomaly == (pdf.anomaly_score > threshold)).all()


def assert_forest_detects_outliers(pdf):
    assert 0.04 <= pdf.is_iforest_anomaly.mean() <= 0.06
    assert pdf.is_iforest_anomaly[pdf.z_score > 3.5].mean() > 0.5


@pytest.mark.query("sensor_stream_job", *DATASETS)
def test_sensor_job(result):
    assert_columns_match(
        result.table, run_reference_sql("sensor_stream_scores", result)
    )
    assert_forest_detects_outliers(result.frame.query("route == 'output'"))


@pytest.mark.query("device_anomaly_routing_stream", *DATASETS)
def test_routing_job(result):
    pdf = result.frame
    assert_columns_match(
        result.table, run_reference_sql("device_stream_scores", result)
    )
    assert_forest_detects_outliers(pdf)
    assert ((pdf.route == "anomaly") == pdf.filter(like="is_").any(axis=1)).all()


@pytest.mark.query("anomaly_archive_chain", *DATASETS)
def test_all_control_limit_breaches_are_archived(result):
    assert_columns_match(result.table, run_reference_sql("archived_breaches", result))
    assert (result.frame.all_entries >= result.frame.spc_entries).all()


@pytest.mark.query("detector_hit_rates", *DATASETS)
def test_combined_hits_are_between_max_and_sum_of_detector_hits(result):
    threshold_hits = result.table.filter(
        pc.field("detector").isin(["SPC_3SIGMA", "Z_SCORE_OUTLIER"])
    )
    assert_same_rows(
        threshold_hits, run_reference_sql("threshold_detector_hits", result)
    )
    hits = result.frame.pivot(index="fault_kind", columns="detector", values="flagged")
    per_detector_hits = hits.drop(columns="ANY")
    assert hits.ANY.between(
        per_detector_hits.max(axis=1), per_detector_hits.sum(axis=1)
    ).all()
    assert hits.ISOLATION_FOREST.sum() > 0


@pytest.mark.query("detector_hit_rates", "sf0.01")
def test_detectors_flag_spikes_at_higher_rate_than_normal_readings(result):
    hit_rates = result.frame.pivot(
        index="detector", columns="fault_kind", values="flagged_share"
    )
    assert (hit_rates.spike > 3 * hit_rates.normal).all()


@pytest.mark.query("forest_training_samples", *DATASETS)
def test_training_samples_are_full_size_and_uniform(result):
    readings = select(
        "SELECT *, hour(event_time) AS hour FROM usable_readings", result.data_dir
    )
    samples = result.frame.merge(readings)
    assert samples.groupby("tree_id").reading_id.nunique().to_dict() == dict.fromkeys(
        range(100), 256
    )
    assert len(samples) == result.table.num_rows == 25_600
    for column in ("device_id", "metric_name", "hour"):
        distributions = [
            pdf[column].value_counts(normalize=True) for pdf in (samples, readings)
        ]
        assert distributions[0].sub(distributions[1], fill_value=0).abs().max() < 0.015
    expected_distinct_count = len(readings) * (1 - (1 - 256 / len(readings)) ** 100)
    assert samples.reading_id.nunique() == pytest.approx(
        expected_distinct_count, rel=0.02
    )


@pytest.mark.query("isolation_forest_fit", *DATASETS)
def test_saved_trees_are_well_formed(result):
    nodes = {
        (node["tree_id"], node["node_id"]): node for node in result.table.to_pylist()
    }
    assert [nodes[tree_id, 1]["sample_count"] for tree_id in range(100)] == [256] * 100
    for (tree_id, node_id), node in nodes.items():
        children = [nodes.get((tree_id, 2 * node_id + side)) for side in (0, 1)]
        assert node["depth"] == node_id.bit_length() - 1 <= 8
        assert node["sample_count"] > 0
        if node["feature"] is None:
            assert node["threshold"] is None and children == [None, None]
        else:
            assert node["feature"] in ("metric_value", "z_score")
            assert math.isfinite(node["threshold"])
            assert (
                sum(child["sample_count"] for child in children) == node["sample_count"]
            )


@pytest.mark.query("isolation_forest_flags", *DATASETS)
def test_fits_one_forest_per_metric(result):
    expected = select(
        """SELECT reading_id, metric_name, metric_value, z_score FROM device_scores
           WHERE win_start = date_trunc('minute', event_time)""",
        result.data_dir,
    )
    assert_columns_match(result.table, expected)
    metric_groups = result.frame.groupby("metric_name")
    for _, group in metric_groups:
        assert_top_five_percent_flagged(group)
        assert (
            group.groupby(["metric_value", "z_score"]).anomaly_score.nunique().max()
            == 1
        )
    large_groups = metric_groups.filter(lambda group: len(group) >= 256)
    assert large_groups.is_iforest_anomaly[large_groups.z_score > 3.5].mean() >= 0.8


@pytest.mark.query("cross_metric_forest", *DATASETS)
def test_flags_multivariate_outliers(result):
    expected = select(
        """SELECT device_id, event_time, dt / sqrt(var_t) AS temperature_z,
               dv / sqrt(var_v) AS voltage_z FROM joint_points""",
        result.data_dir,
    )
    assert_columns_match(result.table, expected)
    pdf = result.frame
    assert_top_five_percent_flagged(pdf)
    assert (
        pdf.is_iforest_anomaly[pdf.filter(like="_z").abs().max(axis=1) > 4].mean()
        >= 0.8
    )


@pytest.mark.query("frozen_forest_stream", *DATASETS)
def test_frozen_forest_reuses_training_threshold(result):
    inserts = select(
        "SELECT *, event_time < '2024-02-01' AS is_training FROM sensor_metrics",
        result.data_dir,
    )
    pdf = result.frame.merge(inserts)
    assert len(pdf) == len(inserts) == result.table.num_rows
    training_pdf = pdf[pdf.is_training]
    assert_top_five_percent_flagged(training_pdf)
    threshold = training_pdf.anomaly_score[training_pdf.is_iforest_anomaly == 0].max()
    assert (pdf.is_iforest_anomaly == (pdf.anomaly_score > threshold)).all()
    outliers = pdf[np.isfinite(pdf.z_score) & (pdf.z_score > 3.5)]
    assert (outliers.anomaly_score > pdf.anomaly_score.median()).mean() >= 0.9


@pytest.mark.query("microbatch_forest_stream", *DATASETS)
def test_fits_one_forest_per_hourly_batch(result):
    expected = select(
        """SELECT reading_id, date_trunc('hour', received_at) AS batch_hour,
               if(min(metric_value) OVER w = max(metric_value) OVER w, 0,
                  abs(metric_value - avg(metric_value) OVER w) / stddev(metric_value) OVER w)
                  AS z_score
           FROM usable_readings WINDOW w AS (PARTITION BY metric_name, batch_hour)""",
        result.data_dir,
    )
    assert_columns_match(result.table, expected)
    pdf = result.frame
    for _, batch in pdf.groupby("batch_hour"):
        assert_top_five_percent_flagged(batch)
    is_above_median = pdf.anomaly_score > pdf.groupby(
        "batch_hour"
    ).anomaly_score.transform("median")
    assert is_above_median[pdf.z_score > 3.5].mean() >= 0.9


@pytest.mark.query("fault_kind_classifier", *DATASETS)
def test_predicts_known_fault_kind_for_every_held_out_reading(result):
    expected = select(
        """SELECT reading_id, fault_kind
           FROM usable_readings LEFT JOIN reading_labels USING (reading_id)
           WHERE event_time >= '2024-03-01'""",
        result.data_dir,
    )
    assert_columns_match(result.table, expected)
    training_labels = select(
        """SELECT fault_kind FROM usable_readings JOIN reading_labels USING (reading_id)
           WHERE event_time < '2024-03-01' AND fault_kind IS NOT NULL""",
        result.data_dir,
    )
    assert set(result.frame.predicted_kind) <= set(training_labels.fault_kind)


@pytest.mark.query("fault_kind_classifier", "sf0.01")
def test_fault_classifier_accuracy_on_held_out_readings(result):
    labelled = result.frame.dropna()
    is_correct = labelled.fault_kind == labelled.predicted_kind
    assert is_correct.mean() >= 0.85
    assert is_correct.groupby(labelled.fault_kind).mean().mean() >= 0.75


@pytest.mark.query("next_reading_forecast", *DATASETS)
def test_forecast_outperforms_naive_baseline(result):
    expected = select(
        """SELECT reading_id, metric_value, sigma, lag(metric_value) OVER (
               PARTITION BY device_id, metric_name ORDER BY seq_no) AS previous_value
           FROM series_readings QUALIFY seq_no > 10 AND event_time >= '2024-03-01'""",
        result.data_dir,
    )
    assert_columns_match(result.table, expected.drop(columns="sigma"))
    pdf = result.frame.merge(expected)
    assert np.isfinite(pdf.forecast).all()
    assert np.allclose(pdf.residual, pdf.metric_value - pdf.forecast)
    pdf = pdf[pdf.sigma > 0]
    naive_error = ((pdf.metric_value - pdf.previous_value).abs() / pdf.sigma).mean()
    assert (pdf.residual.abs() / pdf.sigma).mean() <= 0.9 * naive_error


@pytest.mark.query("device_alert_risk", "sf0.1", "awkward")
def test_known_devices_get_daily_risk_scores(result):
    expected = select(
        """SELECT device_id, risk_date, list_contains(dates, risk_date)::BIGINT AS alerted
           FROM (
               SELECT device_id, list(event_time::DATE) AS dates,
                   DATE '2024-02-01' + unnest(range(29))::INT AS risk_date
               FROM anomaly_alerts WHERE device_id <> ''
               GROUP BY device_id HAVING min(event_time) < '2024-02-01')""",
        result.data_dir,
    )
    assert_columns_match(result.table, expected)
    assert result.frame.risk.between(0, 1).all()


@pytest.mark.query("device_alert_risk", "sf0.1")
def test_risk_auc_and_calibration_on_held_out_days(result):
    pdf = result.frame
    num_positives = pdf.alerted.sum()
    num_negatives = (1 - pdf.alerted).sum()
    rank_sum = pdf.risk.rank()[pdf.alerted == 1].sum()
    assert (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    ) >= 0.65
    assert pdf.risk.mean() == pytest.approx(pdf.alerted.mean(), abs=0.05)


@pytest.mark.query("series_behaviour_clusters", *DATASETS)
def test_clusters_are_compact_and_converged(result):
    expected = select(
        """SELECT device_id, metric_name,
               ln(max(sigma) / median(max(sigma)) OVER (PARTITION BY metric_name)) AS log_spread,
               avg(moving_range) / max(sigma) AS roughness
           FROM series_readings WHERE sigma > 0
           GROUP BY device_id, metric_name HAVING count(*) >= 30""",
        result.data_dir,
    )
    assert_columns_match(result.table, expected)
    pdf = result.frame
    points = pdf[["log_spread", "roughness"]]
    centroids = points.groupby(pdf.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == pdf.cluster_no).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points - points.mean()) ** 2).to_numpy().sum() / 2
    )
