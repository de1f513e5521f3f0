SELECT reading_id, count(*) OVER w AS sample_count, avg(metric_value) OVER w AS moving_avg,
    if(min(metric_value) OVER w = max(metric_value) OVER w, 0, stddev_samp(metric_value) OVER w)
        AS moving_stddev,
    if(moving_stddev = 0, 0, abs(metric_value - moving_avg) / moving_stddev) AS z_score,
    if(z_score > 3.5, 1, 0)::BIGINT AS is_z_score_outlier
FROM usable_readings
WINDOW w AS (
    PARTITION BY device_id, metric_name ORDER BY epoch_us(event_time)
    RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING
)
