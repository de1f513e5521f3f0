SELECT record_id, payload, received_at,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN sensor_id IS NULL THEN 'no_sensor_id'
        ELSE 'no_reading'
    END AS reason
FROM sensor_records
WHERE NOT is_valid
