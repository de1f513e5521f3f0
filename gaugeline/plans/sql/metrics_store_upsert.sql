WITH candidates AS (
    SELECT metric_name, device_id, date_trunc('millisecond', event_time) AS event_time,
        metric_value, moving_avg, moving_stddev, z_score,
        (z_score > 3)::BIGINT AS is_spc_anomaly, reading_id
    FROM fleet_scores
    WHERE win_start = date_trunc('minute', fleet_scores.event_time)
    UNION ALL BY NAME
    SELECT * FROM current_metrics
)
SELECT metric_name, device_id, event_time, metric_value, moving_avg, moving_stddev, z_score,
    is_spc_anomaly, strftime(event_time, '%Y%m')::INT AS yyyymm,
    CASE
        WHEN reading_id IS NULL THEN 'kept'
        WHEN count(insert_id) OVER store_key > 0 THEN 'replaced'
        ELSE 'inserted'
    END AS outcome
FROM candidates
WINDOW store_key AS (PARTITION BY metric_name, device_id, event_time)
QUALIFY row_number() OVER (store_key ORDER BY reading_id DESC NULLS LAST) = 1
