WITH messages AS (
    SELECT 'output' AS destination, record_id, partition_no, received_at
    FROM stream_scores WHERE feed = 'sensor'
    UNION ALL
    SELECT 'dead_letter', record_id, partition_no, received_at
    FROM sensor_records WHERE NOT is_valid
)
SELECT destination, partition_no, date_trunc('hour', received_at) AS received_hour,
    count(*) AS messages, count(DISTINCT record_id) AS records
FROM messages
GROUP BY ALL
