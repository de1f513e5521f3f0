WITH fleet AS (SELECT reading_id, max(z_score) AS fleet_z FROM fleet_scores GROUP BY ALL),
device AS (SELECT reading_id, max(z_score) AS device_z FROM device_scores GROUP BY ALL)
SELECT reading_id, event_time, device_id, metric_name, metric_value, fleet_z, device_z,
    CASE WHEN device_z <= 3.5 THEN 'fleet' WHEN fleet_z <= 3.5 THEN 'device' ELSE 'both' END
        AS outlier_scope
FROM device_readings JOIN fleet USING (reading_id) JOIN device USING (reading_id)
WHERE fleet_z > 3.5 OR device_z > 3.5
