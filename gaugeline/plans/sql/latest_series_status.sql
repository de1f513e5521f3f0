WITH stored AS (
    SELECT device_id, metric_name, event_time AS last_time, metric_value, z_score, is_spc_anomaly
    FROM current_metrics
    QUALIFY row_number() OVER (PARTITION BY device_id, metric_name ORDER BY event_time DESC) = 1
), alerted AS (
    SELECT device_id, metric_name, max(event_time) AS last_alert_time,
        last(anomaly_type ORDER BY event_time, anomaly_type) AS last_alert_type,
        count(DISTINCT alert_id) FILTER (
            event_time > (SELECT max(event_time) - INTERVAL 24 HOUR FROM anomaly_alerts)
        ) AS recent
    FROM anomaly_alerts
    GROUP BY device_id, metric_name
)
SELECT * EXCLUDE (recent), coalesce(recent, 0) AS recent_alerts
FROM stored FULL JOIN alerted USING (device_id, metric_name)
