-- The current rows of the metrics store whose value is finite.
SELECT * FROM current_metrics WHERE isfinite(metric_value)
