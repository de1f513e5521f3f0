WITH pairs AS (
    SELECT *, date_trunc('minute', received_at) AS batch_minute FROM reading_windows
), batches AS (
    SELECT batch_minute,
        max(max(event_time)) OVER (
            ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 10 MINUTE AS watermark_time
    FROM pairs
    GROUP BY batch_minute
)
SELECT reading_id, event_time, batch_minute, watermark_time,
    (count(*) FILTER (win_start + INTERVAL 5 MINUTE <= watermark_time))::INT AS lost_windows
FROM pairs JOIN batches USING (batch_minute)
WHERE event_time < watermark_time
GROUP BY ALL
