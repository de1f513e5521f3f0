WITH subgroups AS (
    SELECT device_id, metric_name, time_bucket(INTERVAL 5 MINUTE, event_time) AS subgroup_start,
        count(*) AS n, avg(metric_value) AS mean,
        if(min(metric_value) < max(metric_value), stddev_samp(metric_value), 0) AS s,
        4 * (n - 1) / (4 * n - 3) AS c4
    FROM usable_readings
    GROUP BY device_id, metric_name, subgroup_start
    HAVING n > 1
)
SELECT device_id, metric_name, subgroup_start, n AS sample_count, mean AS subgroup_avg,
    s AS subgroup_stddev,
    sum(n * mean) OVER series / sum(n) OVER series AS center,
    sqrt(sum((n - 1) * s * s) OVER series / sum(n - 1) OVER series) AS sigma,
    center + 3 * sigma / sqrt(n) AS ucl,
    center - 3 * sigma / sqrt(n) AS lcl,
    sigma * (c4 + 3 * sqrt(1 - c4 * c4)) AS s_ucl,
    (sigma > 0 AND (mean > ucl OR mean < lcl))::BIGINT AS mean_signal,
    (sigma > 0 AND s > s_ucl)::BIGINT AS spread_signal
FROM subgroups
WINDOW series AS (PARTITION BY device_id, metric_name)
