WITH scores AS (
    SELECT * REPLACE (
        coalesce(device_id, '') AS device_id, date_trunc('millisecond', event_time) AS event_time
    )
    FROM stream_scores
    WHERE feed = 'device'
)
SELECT metric_name, device_id, event_time, metric_value, moving_avg, moving_stddev, z_score,
    (z_score > 3)::BIGINT AS is_spc_anomaly, strftime(event_time, '%Y%m')::INT AS yyyymm
FROM scores
QUALIFY row_number() OVER (
    PARTITION BY metric_name, device_id, event_time ORDER BY win_start DESC, record_id DESC
) = 1
