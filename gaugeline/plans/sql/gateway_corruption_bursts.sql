WITH periods AS (
    SELECT partition_no, time_bucket(INTERVAL 5 MINUTE, received_at) AS period_start,
        count(*) AS records, count(*) FILTER (device_id IS NULL OR metric_value IS NULL) AS corrupt
    FROM decoded_records
    WHERE feed = 'gateway'
    GROUP BY ALL
), charted AS (
    SELECT *, sum(corrupt) OVER w / sum(records) OVER w AS center
    FROM periods
    WINDOW w AS (PARTITION BY partition_no)
), signals AS (
    SELECT *, period_start - to_minutes(
        5 * row_number() OVER (PARTITION BY partition_no ORDER BY period_start)) AS burst
    FROM charted
    WHERE corrupt / records > least(center + 3 * sqrt(center * (1 - center) / records), 1)
)
SELECT partition_no, min(period_start) AS burst_start,
    max(period_start) + INTERVAL 5 MINUTE AS burst_end, sum(records) AS records,
    sum(corrupt) AS corrupt, sum(corrupt) / sum(records) AS corrupt_share, max(center) AS usual_share
FROM signals
GROUP BY partition_no, burst
