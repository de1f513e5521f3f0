SELECT record_id, 'archived' AS status, device_or_unknown AS device_id,
    metric_or_unknown AS metric_name,
    strftime(received_at, 'year=%Y/month=%m/day=%d/') || device_or_unknown || '/'
        || metric_or_unknown || strftime(received_at, '_alert_%Y%m%d-%H%M%S-%f.json') AS object_key
FROM anomaly_records
WHERE body IS NOT NULL
UNION ALL BY NAME
SELECT record_id, 'rejected' AS status FROM anomaly_records WHERE body IS NULL
