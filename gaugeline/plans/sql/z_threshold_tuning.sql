WITH judged AS (
    SELECT reading_id, fault_kind = 'spike' AS is_spike, max(z_score) AS z
    FROM device_scores JOIN reading_labels USING (reading_id)
    WHERE fault_kind IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT threshold,
        (SELECT count(*) FROM judged WHERE is_spike AND z > threshold) AS hits,
        (SELECT count(*) FROM judged WHERE NOT is_spike AND z > threshold) AS false_alarms,
        (SELECT count(*) FROM judged WHERE is_spike AND z <= threshold) AS misses
    FROM (SELECT unnest(range(3, 11)) / 2 AS threshold)
)
SELECT threshold, hits AS true_positives, false_alarms AS false_positives,
    misses AS false_negatives,
    if(hits = 0, 0, hits / (hits + false_alarms)) AS precision_rate,
    if(hits = 0, 0, hits / (hits + misses)) AS recall_rate,
    if(hits = 0, 0, 2 * hits / (2 * hits + false_alarms + misses)) AS f1,
    row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM outcomes
