WITH alerts AS (
    SELECT DISTINCT *, isfinite(observed_value) AND isfinite(ucl) AND isfinite(lcl) AS is_finite
    FROM anomaly_alerts
)
SELECT event_time::DATE AS alert_date, anomaly_type, metric_name, count(*) AS alerts,
    count(DISTINCT (device_id, event_time)) AS readings, count(DISTINCT device_id) AS devices,
    count(*) FILTER (is_finite AND observed_value > ucl) AS above_ucl,
    count(*) FILTER (is_finite AND observed_value < lcl) AS below_lcl,
    max(greatest(observed_value - ucl, lcl - observed_value)) FILTER (is_finite) AS max_excess
FROM alerts
GROUP BY ALL
