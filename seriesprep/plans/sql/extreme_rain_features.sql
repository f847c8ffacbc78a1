-- Rain classes, extreme flags and their counts over the last seven rows.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
thresholds AS (
    SELECT station_id, round(quantile_cont(prcp, 0.95), 9) AS threshold FROM archive GROUP BY ALL
)
SELECT obs_id, station_id, obs_time, ((prcp > threshold) IS TRUE)::INT AS is_extreme_rain,
    CASE WHEN prcp <= 0 THEN '无降水' WHEN prcp <= 10 THEN '小雨' WHEN prcp <= 25 THEN '中雨'
        WHEN prcp <= 50 THEN '大雨' WHEN prcp > 50 THEN '暴雨' END AS rain_intensity,
    if(count(*) OVER last_7 = 7, count(*) FILTER (prcp > 0) OVER last_7, NULL)::INT AS rain_days,
    if(count(*) OVER last_7 = 7, count(*) FILTER (prcp > threshold) OVER last_7, NULL)::INT
        AS extreme_rain_days
FROM archive JOIN thresholds USING (station_id)
WINDOW last_7 AS (PARTITION BY station_id ORDER BY obs_time, obs_id ROWS 6 PRECEDING)
