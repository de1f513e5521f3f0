-- Usable readings with their place in their series and the statistics of the whole series.
SELECT *,
    row_number() OVER in_order AS seq_no,
    abs(metric_value - lag(metric_value) OVER in_order) AS moving_range,
    avg(metric_value) OVER series AS center,
    coalesce(stddev_samp(metric_value) OVER series, 0)
        * (min(metric_value) OVER series < max(metric_value) OVER series)::INT AS sigma
FROM usable_readings
WINDOW series AS (PARTITION BY device_id, metric_name),
    in_order AS (PARTITION BY device_id, metric_name ORDER BY event_time, reading_id)
