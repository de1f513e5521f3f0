SELECT grain, metric_name, date_trunc(grain, event_time) AS period_start, count(*) AS readings,
    count(DISTINCT device_id) AS devices, avg(metric_value) AS mean_value,
    if(min(metric_value) < max(metric_value), stddev_samp(metric_value), 0) AS stddev_value,
    min(metric_value) AS min_value, max(metric_value) AS max_value,
    count(*) FILTER (is_spc_anomaly = 1) AS flagged
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM finite_history)
GROUP BY ALL
