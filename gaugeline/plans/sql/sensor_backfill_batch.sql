WITH pairs AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS win_start
    FROM sensor_records
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(reading)
)
SELECT record_id, win_start, 'output' AS route, sensor_id, metric_type, event_time, reading,
    avg(reading) OVER w AS moving_avg,
    if(min(reading) OVER w < max(reading) OVER w, stddev_samp(reading) OVER w, 0) AS moving_stddev,
    moving_avg + 3 * moving_stddev AS ucl,
    moving_avg - 3 * moving_stddev AS lcl,
    if(moving_stddev = 0, 0, abs(reading - moving_avg) / moving_stddev) AS z_score,
    (z_score > 3.5)::BIGINT AS is_z_score_outlier
FROM pairs
WINDOW w AS (PARTITION BY sensor_id, metric_type, win_start)
UNION ALL BY NAME
SELECT record_id, 'dead_letter' AS route
FROM sensor_messages ANTI JOIN pairs USING (record_id)
