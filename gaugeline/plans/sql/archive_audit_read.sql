SELECT received_at::DATE AS archive_date, device_or_unknown AS device_id,
    metric_or_unknown AS metric_name, count(*) AS entries, min(event_time) AS first_event,
    max(event_time) AS last_event, max(z_score) FILTER (isfinite(z_score)) AS max_z
FROM anomaly_records
WHERE body IS NOT NULL AND archive_date BETWEEN '2024-02-27' AND '2024-03-01'
GROUP BY ALL
