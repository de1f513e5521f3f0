WITH standardised AS (
    SELECT *, (metric_value - center) / sigma AS raw, if(abs(raw) < 1e-9, 0, raw) AS sigmas
    FROM series_readings
    WHERE sigma > 0
), recent AS (
    SELECT *,
        list_reverse(
            list(sigmas) OVER (PARTITION BY device_id, metric_name ORDER BY seq_no ROWS 7 PRECEDING)
        ) AS newest_first
    FROM standardised
)
SELECT reading_id, rule_no, device_id, metric_name, event_time, sigmas
FROM recent
JOIN (VALUES (1, 3, 1, 1), (2, 2, 2, 3), (3, 1, 4, 5), (4, 0, 8, 8))
    rules(rule_no, distance, hits, span) ON abs(sigmas) > distance
WHERE len(list_filter(newest_first[:span], lambda s: sign(sigmas) * s > distance)) >= hits
