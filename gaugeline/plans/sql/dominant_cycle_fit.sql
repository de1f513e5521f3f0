WITH placed AS (
    SELECT device_id, metric_name, metric_value AS y, unnest(range(4, 121))::INT AS k,
        time_bucket(INTERVAL 30 MINUTE, event_time) AS period_start,
        (epoch_us(event_time) - epoch_us(period_start)) / 3600e6 AS hours
    FROM usable_readings
), waves AS (
    SELECT *, sin(2 * pi() * k * hours) AS s, cos(2 * pi() * k * hours) AS c FROM placed
), moments AS (
    SELECT device_id, metric_name, period_start, k, count(*) AS readings, var_pop(y) AS yy,
        var_pop(s) AS ss, var_pop(c) AS cc, covar_pop(s, c) AS sc,
        covar_pop(y, s) AS ys, covar_pop(y, c) AS yc
    FROM waves
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(y) < max(y)
), fits AS (
    SELECT *, (ys * cc - yc * sc) / (ss * cc - sc * sc) AS a,
        (yc * ss - ys * sc) / (ss * cc - sc * sc) AS b, (a * ys + b * yc) / yy AS explained
    FROM moments
    WHERE ss * cc - sc * sc >= 0.01
), best AS (
    SELECT * FROM fits
    QUALIFY explained >= max(explained) OVER (PARTITION BY device_id, metric_name, period_start) - 1e-9
)
SELECT device_id, metric_name, period_start, readings, min(k) AS cycles_per_hour,
    arg_min(explained, k) AS explained_share, arg_min(sqrt(a * a + b * b), k) AS amplitude
FROM best
GROUP BY ALL
