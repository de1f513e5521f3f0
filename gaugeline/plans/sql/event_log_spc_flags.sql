WITH pairs AS (
    SELECT event_type, value,
        time_bucket(INTERVAL 6 HOUR, ts)::TIMESTAMPTZ - to_hours(6 * unnest(range(4))) AS win_start
    FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL AND isfinite(value)
), baselines AS (
    SELECT event_type, win_start, count(*) AS sample_count, avg(value) AS moving_avg,
        if(min(value) < max(value), stddev_samp(value), 0) AS moving_stddev
    FROM pairs
    GROUP BY ALL
)
SELECT event_type, win_start, sample_count, moving_avg, moving_stddev,
    moving_avg + 3 * moving_stddev AS ucl, moving_avg - 3 * moving_stddev AS lcl,
    count(*) FILTER (abs(value - moving_avg) / nullif(moving_stddev, 0) > 3) AS spc_anomalies,
    count(*) FILTER (abs(value - moving_avg) / nullif(moving_stddev, 0) > 3.5) AS z_outliers
FROM pairs JOIN baselines USING (event_type, win_start)
GROUP BY ALL
