WITH numbered AS (
    SELECT *, 8 * (row_number() OVER (ORDER BY insert_id) - 1) // count(*) OVER () + 1 AS arrival
    FROM sensor_metrics
), delivered AS (
    SELECT *, unnest(range(arrival, 9))::INT AS delivery_no FROM numbered
), published AS (
    SELECT * FROM delivered
    QUALIFY insert_id = max(insert_id) OVER (
        PARTITION BY delivery_no, metric_name, device_id, event_time)
)
SELECT delivery_no, strftime(event_time, '%Y%m')::INT AS yyyymm, metric_name,
    count(*) AS stored_rows, count(*) FILTER (is_spc_anomaly = 1) AS flagged_rows,
    avg(z_score) FILTER (isfinite(z_score)) AS mean_z, max(event_time) AS last_time
FROM published
GROUP BY ALL
