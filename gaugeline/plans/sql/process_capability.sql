WITH specs AS (
    SELECT metric_name, if(isfinite(lsl), lsl, NULL) AS lsl, if(isfinite(usl), usl, NULL) AS usl
    FROM metric_specs
)
SELECT device_id, metric_name, count(*) AS readings, avg(metric_value) AS mean_value,
    max(sigma) AS sigma_overall,
    coalesce(avg(moving_range), 0) / 1.128 AS sigma_within,
    (usl - lsl) / nullif(6 * sigma_within, 0) AS cp,
    least(usl - mean_value, mean_value - lsl) / nullif(3 * sigma_within, 0) AS cpk,
    (usl - lsl) / nullif(6 * sigma_overall, 0) AS pp,
    least(usl - mean_value, mean_value - lsl) / nullif(3 * sigma_overall, 0) AS ppk,
    count(*) FILTER (metric_value < lsl OR metric_value > usl) AS out_of_spec
FROM series_readings LEFT JOIN specs USING (metric_name)
GROUP BY device_id, metric_name, lsl, usl
