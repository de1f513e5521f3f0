SELECT device_id, event_time, temperature, voltage,
    (dt * dt * var_v - 2 * dt * dv * covariance + dv * dv * var_t)
        / (var_t * var_v - covariance * covariance) AS t2,
    (t2 > 11.829)::BIGINT AS is_anomaly
FROM joint_points
WHERE abs(covariance) / sqrt(var_t * var_v) < 0.9999
