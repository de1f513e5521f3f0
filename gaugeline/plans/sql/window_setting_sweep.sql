WITH settings AS (
    SELECT *, unnest([1, 5, 15, 60]) AS window_minutes, unnest([1, 1, 5, 15]) AS slide_minutes
    FROM usable_readings
), pairs AS (
    SELECT *,
        floor(epoch(event_time) / 60 / slide_minutes)
            - unnest(range(window_minutes // slide_minutes)) AS window_no
    FROM settings
), scores AS (
    SELECT *, count(*) OVER w AS size,
        if(
            min(metric_value) OVER w < max(metric_value) OVER w,
            abs(metric_value - avg(metric_value) OVER w) / stddev_samp(metric_value) OVER w,
            0
        ) AS z
    FROM pairs
    WINDOW w AS (PARTITION BY window_minutes, device_id, metric_name, window_no)
)
SELECT window_minutes, slide_minutes, metric_name,
    count(DISTINCT (device_id, window_no)) AS windows,
    count(DISTINCT (device_id, window_no)) FILTER (size <= 10) AS thin_windows,
    count(*) AS scored_pairs,
    count(*) FILTER (z > 3) AS spc_pairs,
    count(DISTINCT reading_id) FILTER (z > 3) AS spc_readings,
    count(DISTINCT reading_id) FILTER (z > 3.5) AS outlier_readings
FROM scores
GROUP BY ALL
