WITH first_run AS (
    SELECT least(max(event_time), TIMESTAMPTZ '2024-03-01') - INTERVAL 10 MINUTE AS watermark
    FROM sensor_records
    WHERE is_valid AND metric_type IS NOT NULL AND isfinite(reading)
        AND received_at <= event_time + INTERVAL 10 MINUTE AND received_at < '2024-03-01'
)
SELECT record_id, win_start, 'output' AS route, moving_avg, moving_stddev, z_score,
    if(win_start + INTERVAL 5 MINUTE <= (SELECT watermark FROM first_run), 1, 2) AS run_no
FROM stream_scores
WHERE feed = 'sensor'
UNION ALL BY NAME
SELECT record_id, 'dead_letter' AS route, if(received_at < '2024-03-01', 1, 2) AS run_no
FROM sensor_records
WHERE NOT is_valid
