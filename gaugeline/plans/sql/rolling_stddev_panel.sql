SELECT metric_name, device_id, event_time, metric_value, count(*) OVER w AS rolling_count,
    avg(metric_value) OVER w AS rolling_avg,
    if(min(metric_value) OVER w < max(metric_value) OVER w, stddev_samp(metric_value) OVER w, 0)
        AS rolling_stddev
FROM finite_history
WINDOW w AS (
    PARTITION BY metric_name, device_id ORDER BY epoch_us(event_time)
    RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW
)
