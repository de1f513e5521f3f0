-- A reading 250 places back weighs less than 1e-24.
WITH recent AS (
    SELECT *,
        list(metric_value) OVER (
            PARTITION BY device_id, metric_name ORDER BY seq_no ROWS 250 PRECEDING
        ) AS history
    FROM series_readings
    WHERE sigma > 0
), smoothed AS (
    SELECT *, list_reduce(history, lambda e, x: 0.8 * e + 0.2 * x, center) AS ewma FROM recent
)
SELECT reading_id, device_id, metric_name, seq_no, ewma,
    center + sigma * sqrt(1 - pow(0.64, seq_no)) AS ucl,
    center - sigma * sqrt(1 - pow(0.64, seq_no)) AS lcl,
    (ewma > ucl OR ewma < lcl)::BIGINT AS is_drift
FROM smoothed
