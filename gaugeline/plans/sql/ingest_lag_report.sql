WITH lags AS (
    SELECT device_id, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag,
        event_time < max(event_time) OVER (
            PARTITION BY device_id ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS is_overtaken
    FROM device_readings
    WHERE event_time IS NOT NULL AND device_id IS NOT NULL
)
SELECT device_id, count(*) AS readings,
    list(lag ORDER BY lag)[ceil(0.5 * count(*))::BIGINT] AS p50_lag,
    list(lag ORDER BY lag)[ceil(0.99 * count(*))::BIGINT] AS p99_lag,
    max(lag) AS max_lag, count(*) FILTER (lag > 600) AS late_readings,
    count(*) FILTER (lag < 0) AS ahead_readings, count(*) FILTER (is_overtaken) AS out_of_order
FROM lags
GROUP BY device_id
