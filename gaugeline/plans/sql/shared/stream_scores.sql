-- On-time messages in their closed windows: per sensor and metric, or per metric over all devices.
WITH used AS (
    SELECT *, max(event_time) OVER (PARTITION BY feed) - INTERVAL 10 MINUTE AS watermark
    FROM decoded_records
    WHERE (feed = 'device' OR feed = 'sensor' AND device_id IS NOT NULL)
        AND metric_name IS NOT NULL AND isfinite(metric_value)
        AND received_at <= event_time + INTERVAL 10 MINUTE
), pairs AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS win_start FROM used
)
SELECT feed, record_id, partition_no, received_at, event_time, device_id, metric_name,
    metric_value, win_start,
    avg(metric_value) OVER w AS moving_avg,
    coalesce(stddev_samp(metric_value) OVER w, 0)
        * (min(metric_value) OVER w < max(metric_value) OVER w)::INT AS moving_stddev,
    if(moving_stddev = 0, 0, abs(metric_value - moving_avg) / moving_stddev) AS z_score
FROM pairs
WHERE win_start + INTERVAL 5 MINUTE <= watermark
WINDOW w AS (PARTITION BY feed, if(feed = 'sensor', device_id, ''), metric_name, win_start)
