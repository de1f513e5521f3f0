-- What must reach the archive whatever the forest flags.
SELECT coalesce(device_id, 'unknown_device') AS device_id, metric_name, count(*) AS spc_entries,
    count(*) FILTER (z_score > 3.5) AS outlier_entries, max(z_score) AS max_z
FROM stream_scores
WHERE feed = 'device' AND z_score > 3
GROUP BY ALL
