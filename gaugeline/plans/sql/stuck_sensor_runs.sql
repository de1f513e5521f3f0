WITH kept AS (
    SELECT device_id, metric_name, event_time, arg_max(metric_value, reading_id) AS value
    FROM usable_readings
    GROUP BY ALL
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY device_id, metric_name ORDER BY event_time DESC) AS age,
        row_number() OVER (PARTITION BY device_id, metric_name, value ORDER BY event_time DESC)
            AS age_among_equals
    FROM kept
)
SELECT device_id, metric_name, min(event_time) AS started_at, max(event_time) AS ended_at,
    value AS stuck_value, count(*) AS readings, min(age) = 1 AS is_ongoing
FROM numbered
GROUP BY device_id, metric_name, value, age - age_among_equals
HAVING readings >= 10
