-- Decoded sensor messages under their own field names.
SELECT * RENAME (device_id AS sensor_id, metric_name AS metric_type, metric_value AS reading),
    device_id IS NOT NULL AND metric_value IS NOT NULL AS is_valid
FROM decoded_records
WHERE feed = 'sensor'
