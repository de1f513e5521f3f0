WITH periods AS (
    SELECT device_id, a.metric_name AS metric_a, b.metric_name AS metric_b,
        event_time < '2024-03-01' AS is_before, count(*) AS points,
        CASE
            WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value)
        END AS correlation
    FROM instant_values a JOIN instant_values b USING (device_id, event_time)
    WHERE a.metric_name < b.metric_name
    GROUP BY ALL
    HAVING points >= 10
)
SELECT device_id, metric_a, metric_b, earlier.points AS points_before,
    later.points AS points_after, earlier.correlation AS corr_before,
    later.correlation AS corr_after,
    if(abs(corr_before - corr_after) > 0.5, 1, 0)::BIGINT AS is_break
FROM periods earlier JOIN periods later USING (device_id, metric_a, metric_b)
WHERE earlier.is_before AND NOT later.is_before
