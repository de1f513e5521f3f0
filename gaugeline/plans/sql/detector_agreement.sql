SELECT metric_or_unknown AS metric_name, is_spc_anomaly, is_z_score_outlier, is_iforest_anomaly,
    count(*) AS messages, count(DISTINCT device_id) AS devices,
    avg(z_score) FILTER (isfinite(z_score)) AS mean_z,
    count(*) / sum(count(*)) OVER (PARTITION BY metric_or_unknown) AS metric_share
FROM anomaly_records
WHERE is_spc_anomaly IN (0, 1) AND is_z_score_outlier IN (0, 1) AND is_iforest_anomaly IN (0, 1)
GROUP BY metric_or_unknown, is_spc_anomaly, is_z_score_outlier, is_iforest_anomaly
