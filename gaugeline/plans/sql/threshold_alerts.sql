-- The alerts of the two detectors that go by a threshold.
SELECT reading_id, win_start, anomaly_type, date_trunc('millisecond', event_time) AS event_time,
    device_id, metric_name, metric_value AS observed_value,
    moving_avg + 3 * moving_stddev AS ucl, moving_avg - 3 * moving_stddev AS lcl
FROM fleet_scores
JOIN (VALUES ('SPC_3SIGMA', 3), ('Z_SCORE_OUTLIER', 3.5)) detectors(anomaly_type, threshold)
    ON z_score > threshold
