WITH baselines AS (
    SELECT metric_name, device_id, avg(metric_value) AS mean,
        if(min(metric_value) < max(metric_value), stddev_samp(metric_value), 0) AS deviation
    FROM finite_history
    GROUP BY GROUPING SETS ((metric_name, device_id), (metric_name))
    HAVING count(*) >= 30
)
SELECT reading_id,
    CASE WHEN d.mean IS NOT NULL THEN 'device' WHEN m.mean IS NOT NULL THEN 'metric' ELSE 'none' END
        AS basis,
    coalesce(d.mean, m.mean) AS historical_avg,
    coalesce(d.deviation, m.deviation) AS historical_stddev,
    if(historical_stddev = 0, 0, abs(metric_value - historical_avg) / historical_stddev) AS z_score,
    if(z_score > 3, 1, 0)::BIGINT AS is_spc_anomaly,
    if(z_score > 3.5, 1, 0)::BIGINT AS is_z_score_outlier
FROM device_readings r
LEFT JOIN baselines d ON d.metric_name = r.metric_name AND d.device_id = r.device_id
LEFT JOIN baselines m ON m.metric_name = r.metric_name AND m.device_id IS NULL
WHERE r.metric_name IS NOT NULL AND isfinite(metric_value)
