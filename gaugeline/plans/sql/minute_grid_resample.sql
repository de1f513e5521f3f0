WITH means AS (
    SELECT device_id, metric_name, date_trunc('minute', event_time) AS minute_start,
        count(*) AS readings, avg(metric_value) AS grid_value, false AS is_filled
    FROM usable_readings
    GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('minute', minute_start, lead(minute_start) OVER series) AS distance,
        lead(grid_value) OVER series - grid_value AS rise
    FROM means
    WINDOW series AS (PARTITION BY device_id, metric_name ORDER BY minute_start)
)
SELECT * FROM means
UNION ALL
SELECT device_id, metric_name, minute_start + to_minutes(step), 0,
    grid_value + rise * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM gaps WHERE distance <= 6)
