WITH timed AS (
    SELECT *,
        (epoch_us(event_time) - max(epoch_us(event_time)) OVER series) / 3.6e9 AS hours
    FROM usable_readings
    WHERE received_at <= event_time + INTERVAL 24 HOUR
    WINDOW series AS (PARTITION BY device_id, metric_name)
), lines AS (
    SELECT device_id, metric_name, count(*) AS readings,
        if(min(metric_value) < max(metric_value), regr_slope(metric_value, hours), 0)
            AS slope_per_hour,
        max(event_time) AS last_time, regr_intercept(metric_value, hours) AS fitted_value
    FROM timed
    GROUP BY ALL
    HAVING count(DISTINCT event_time) >= 10
)
SELECT lines.*,
    CASE
        WHEN slope_per_hour > 0 AND isfinite(usl) THEN usl
        WHEN slope_per_hour < 0 AND isfinite(lsl) THEN lsl
    END AS spec_limit,
    CASE
        WHEN spec_limit IS NOT NULL THEN greatest((spec_limit - fitted_value) / slope_per_hour, 0)
    END AS hours_to_limit
FROM lines LEFT JOIN metric_specs USING (metric_name)
