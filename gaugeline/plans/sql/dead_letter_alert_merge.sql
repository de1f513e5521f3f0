WITH flags AS (
    SELECT * REPLACE (date_trunc('millisecond', event_time) AS event_time),
        unnest(['SPC_3SIGMA', 'Z_SCORE_OUTLIER', 'ISOLATION_FOREST']) AS anomaly_type,
        unnest([is_spc_anomaly, is_z_score_outlier, is_iforest_anomaly]) AS fired
    FROM anomaly_records
    WHERE event_time IS NOT NULL AND device_id IS NOT NULL AND metric_name IS NOT NULL
        AND isfinite(metric_value) AND isfinite(moving_avg) AND isfinite(moving_stddev)
), known AS (
    SELECT DISTINCT anomaly_type, event_time, device_id, metric_name, 'present' AS outcome
    FROM anomaly_alerts
)
SELECT anomaly_type, event_time, device_id, metric_name, record_id,
    metric_value AS observed_value, moving_avg + 3 * moving_stddev AS ucl,
    moving_avg - 3 * moving_stddev AS lcl, coalesce(outcome, 'inserted') AS outcome
FROM flags LEFT JOIN known USING (anomaly_type, event_time, device_id, metric_name)
WHERE fired = 1
QUALIFY row_number() OVER (
    PARTITION BY anomaly_type, event_time, device_id, metric_name ORDER BY record_id DESC
) = 1
