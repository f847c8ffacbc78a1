-- The comfort index, and the changes of pressure and humidity.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(p), NULL, p) AS p,
        if(isnan(u), NULL, u) AS u
    FROM observations
)
SELECT obs_id, station_id, obs_time,
    0.8 * t + (u / 100) * (t - 14.4) + 46.4 AS temp_humidity_index,
    p - lag(p) OVER series AS pressure_trend,
    t * p AS temp_pressure_index,
    u - lag(u) OVER series AS humidity_change,
    if(pressure_trend > 0, 1, -1) + if(humidity_change > 0, 1, -1) AS weather_change_pattern
FROM archive
WINDOW series AS (PARTITION BY station_id ORDER BY obs_time, obs_id)
