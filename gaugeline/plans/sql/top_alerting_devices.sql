WITH counts AS (
    SELECT strftime(event_time, '%Y%m')::INT AS yyyymm, device_id,
        count(DISTINCT (metric_name, event_time)) AS alerted_readings
    FROM anomaly_alerts
    WHERE device_id <> ''
    GROUP BY ALL
)
SELECT yyyymm, (row_number() OVER ranking)::INT AS place, device_id, alerted_readings,
    alerted_readings / sum(alerted_readings) OVER whole AS month_share,
    sum(alerted_readings) OVER ranking / sum(alerted_readings) OVER whole AS cumulative_share
FROM counts
WINDOW whole AS (PARTITION BY yyyymm),
    ranking AS (PARTITION BY yyyymm ORDER BY alerted_readings DESC, device_id)
QUALIFY place <= 10
