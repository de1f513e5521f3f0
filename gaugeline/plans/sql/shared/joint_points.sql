-- The instants with both a temperature and a voltage, of devices over which both vary.
WITH points AS (
    SELECT device_id, event_time, t.value AS temperature, v.value AS voltage
    FROM instant_values t JOIN instant_values v USING (device_id, event_time)
    WHERE t.metric_name = 'temperature' AND v.metric_name = 'voltage'
)
SELECT *,
    temperature - avg(temperature) OVER device AS dt,
    voltage - avg(voltage) OVER device AS dv,
    var_samp(temperature) OVER device AS var_t,
    var_samp(voltage) OVER device AS var_v,
    covar_samp(temperature, voltage) OVER device AS covariance
FROM points
WINDOW device AS (PARTITION BY device_id)
QUALIFY count(*) OVER device >= 10
    AND min(temperature) OVER device < max(temperature) OVER device
    AND min(voltage) OVER device < max(voltage) OVER device
