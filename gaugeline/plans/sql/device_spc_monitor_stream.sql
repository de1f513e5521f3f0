WITH used AS (
    SELECT * REPLACE (CASE WHEN isfinite(metric_value) THEN metric_value END AS metric_value),
        max(event_time) OVER () - INTERVAL 10 MINUTE AS watermark
    FROM decoded_records
    WHERE feed = 'device' AND metric_name IS NOT NULL
        AND received_at <= event_time + INTERVAL 10 MINUTE
), pairs AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS win_start FROM used
)
SELECT record_id, win_start, win_start + INTERVAL 5 MINUTE AS win_end, event_time, device_id,
    metric_name, metric_value,
    count(metric_value) OVER w AS sample_count,
    avg(metric_value) OVER w AS moving_avg,
    if(min(metric_value) OVER w < max(metric_value) OVER w, stddev_samp(metric_value) OVER w, 0)
        AS moving_stddev,
    moving_avg + 3 * moving_stddev AS ucl,
    moving_avg - 3 * moving_stddev AS lcl,
    if(moving_stddev > 0 AND (metric_value > ucl OR metric_value < lcl), 1, 0)::BIGINT
        AS is_spc_anomaly
FROM pairs
WHERE win_end <= watermark
WINDOW w AS (PARTITION BY metric_name, win_start)
