SELECT policy, partition_no, count(*) AS records, min(record_id) AS first_record_id,
    max(record_id) AS last_record_id,
    sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes
FROM (SELECT *, unnest(['earliest', 'latest']) AS policy FROM device_messages)
WHERE policy = 'earliest' OR received_at >= '2024-02-29 22:00:00'
GROUP BY ALL
