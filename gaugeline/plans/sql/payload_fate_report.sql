WITH fates AS (
    SELECT coalesce(try(decode(msg_key)), 'unknown_device') AS sender, received_at,
        CASE
            WHEN NOT is_valid THEN 'corrupt'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN metric_type IS NULL THEN 'no_metric'
            WHEN NOT isfinite(reading) THEN 'not_finite'
            WHEN received_at > event_time + INTERVAL 10 MINUTE THEN 'late'
            ELSE 'usable'
        END AS fate
    FROM sensor_records
)
SELECT sender, fate, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY sender) AS sender_share,
    max(received_at) AS last_received_at
FROM fates
GROUP BY sender, fate
