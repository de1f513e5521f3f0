WITH sightings AS (
    SELECT DISTINCT device_id, event_time AS last_seen
    FROM device_readings
    WHERE device_id IS NOT NULL AND received_at <= event_time + INTERVAL 10 MINUTE
)
SELECT *, lead(last_seen) OVER (PARTITION BY device_id ORDER BY last_seen) AS resumed_at,
    (epoch_us(coalesce(resumed_at, max(last_seen) OVER ())) - epoch_us(last_seen)) / 1e6
        AS silent_seconds
FROM sightings
QUALIFY silent_seconds > 300
