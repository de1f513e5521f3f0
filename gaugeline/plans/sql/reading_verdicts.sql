WITH scores AS (
    SELECT reading_id,
        if(
            min(finite_value) OVER w < max(finite_value) OVER w,
            abs(finite_value - avg(finite_value) OVER w) / stddev_samp(finite_value) OVER w,
            0
        ) AS z
    FROM reading_windows
    WHERE metric_name IS NOT NULL AND finite_value IS NOT NULL
    WINDOW w AS (PARTITION BY metric_name, win_start)
)
SELECT reading_id,
    CASE WHEN max(z) > 3 THEN 'anomaly' WHEN max(z) <= 3 THEN 'clean' ELSE 'unscored' END AS route,
    count(*) FILTER (z > 3) AS spc_windows, count(*) FILTER (z > 3.5) AS outlier_windows,
    min(z) AS min_z, max(z) AS max_z
FROM device_readings LEFT JOIN scores USING (reading_id)
GROUP BY reading_id
