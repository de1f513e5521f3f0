-- The records of all topics, with the fields of their payloads decoded.
WITH records AS (
    SELECT 'sensor' AS feed, * FROM sensor_messages
    UNION ALL BY NAME SELECT 'gateway' AS feed, * FROM gateway_messages
    UNION ALL BY NAME SELECT 'device' AS feed, * FROM device_messages
    UNION ALL BY NAME SELECT DISTINCT 'dead_letter' AS feed, * FROM dead_letters
), parsed AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS json_value,
        feed IN ('sensor', 'gateway') AS is_sensor
    FROM records
), fields AS (
    SELECT *,
        CASE WHEN json_type(json_value) = 'OBJECT' THEN json_value END AS body,
        body -> '$.timestamp' AS time_field,
        if(is_sensor, (body -> '$.reading'), (body -> '$.metric_value')) AS value_field
    FROM parsed
)
SELECT feed, record_id, partition_no, msg_key, payload, received_at, body,
    if(is_sensor, body ->> '$.sensor_id', body ->> '$.device_id') AS device_id,
    if(is_sensor, body ->> '$.metric_type', body ->> '$.metric_name') AS metric_name,
    CASE
        WHEN json_type(time_field) = 'VARCHAR' THEN TRY_CAST(time_field ->> '$' AS TIMESTAMPTZ)
        WHEN json_type(time_field) LIKE '%BIGINT' THEN to_timestamp(time_field::BIGINT)
    END AS event_time,
    CASE
        WHEN json_type(value_field) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (value_field ->> '$') IN ('NaN', 'Infinity', '-Infinity')
        THEN (value_field ->> '$')::DOUBLE
    END AS metric_value
FROM fields
