WITH aged AS (
    SELECT *, CASE WHEN isfinite(metric_value) THEN metric_value END AS finite_value,
        event_time < TIMESTAMPTZ '2024-01-01 00:00:00+00' AND is_spc_anomaly <> 1 AS has_expired
    FROM current_metrics
)
SELECT if(has_expired, 'daily', 'raw') AS tier, metric_name, device_id,
    if(has_expired, date_trunc('day', event_time), event_time) AS period_start,
    count(*) AS readings, count(finite_value) AS finite_readings, avg(finite_value) AS mean_value,
    CASE
        WHEN min(finite_value) < max(finite_value) THEN stddev_samp(finite_value)
        WHEN count(finite_value) > 0 THEN 0
    END AS stddev_value,
    min(finite_value) AS min_value, max(finite_value) AS max_value
FROM aged
GROUP BY ALL
