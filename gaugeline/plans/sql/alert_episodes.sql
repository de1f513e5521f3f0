WITH gaps AS (
    SELECT *, (epoch_us(event_time) - epoch_us(lag(event_time) OVER series)) / 1e6 AS quiet
    FROM (SELECT DISTINCT * FROM anomaly_alerts)
    WINDOW series AS (PARTITION BY device_id, metric_name ORDER BY event_time, alert_id)
), numbered AS (
    SELECT *, sum(if(quiet > 300, 1, 0)) OVER series AS episode
    FROM gaps
    WINDOW series AS (PARTITION BY device_id, metric_name ORDER BY event_time, alert_id)
)
SELECT device_id, metric_name, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS alerts, count(DISTINCT event_time) AS readings,
    string_agg(DISTINCT anomaly_type, ',' ORDER BY anomaly_type) AS detectors,
    max(quiet) FILTER (quiet > 300) AS quiet_seconds
FROM numbered
GROUP BY device_id, metric_name, episode
