WITH periods AS (
    SELECT partition_no, time_bucket(INTERVAL 15 MINUTE, received_at) AS period_start,
        count(*) AS records, count(*) FILTER (NOT is_valid) AS corrupt
    FROM sensor_records
    GROUP BY ALL
)
SELECT *, corrupt / records AS corrupt_share,
    sum(corrupt) OVER w / sum(records) OVER w AS center,
    least(center + 3 * sqrt(center * (1 - center) / records), 1) AS ucl,
    (corrupt_share > ucl)::BIGINT AS is_excessive
FROM periods
WINDOW w AS (PARTITION BY partition_no)
