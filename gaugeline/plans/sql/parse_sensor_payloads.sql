SELECT record_id, sensor_id, event_time, reading, metric_type, is_valid, payload, received_at
FROM sensor_records
