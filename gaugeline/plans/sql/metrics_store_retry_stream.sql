SELECT yyyymm, metric_name, device_id, count(*) AS stored_rows,
    count(*) FILTER (is_spc_anomaly = 1) AS flagged_rows,
    avg(z_score) FILTER (isfinite(z_score)) AS mean_z, max(insert_id) AS last_insert_id
FROM current_metrics
GROUP BY ALL
