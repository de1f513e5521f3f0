WITH sides AS (
    SELECT metric_name, yyyymm, metric_value, 1 AS is_current FROM finite_history
    UNION ALL
    SELECT metric_name, strftime(event_time + INTERVAL 1 MONTH, '%Y%m')::INT, metric_value, 0
    FROM finite_history
), shares AS (
    SELECT *,
        sum(is_current) OVER at_most / sum(is_current) OVER whole AS current_share,
        sum(1 - is_current) OVER at_most / sum(1 - is_current) OVER whole AS previous_share
    FROM sides
    WINDOW whole AS (PARTITION BY metric_name, yyyymm),
        at_most AS (PARTITION BY metric_name, yyyymm ORDER BY metric_value)
)
SELECT metric_name, yyyymm, count(*) FILTER (is_current = 1) AS readings,
    count(*) FILTER (is_current = 0) AS previous_readings,
    avg(metric_value) FILTER (is_current = 1) - avg(metric_value) FILTER (is_current = 0)
        AS mean_shift,
    max(abs(current_share - previous_share)) AS ks_distance
FROM shares
GROUP BY metric_name, yyyymm
HAVING readings > 0 AND previous_readings > 0
