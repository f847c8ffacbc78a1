-- How often rain follows each pressure and humidity pattern.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(p), NULL, p) AS p, if(isnan(u), NULL, u) AS u,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
patterns AS (
    SELECT station_id, obs_time, lead(prcp) OVER series AS next_prcp,
        if(p > lag(p) OVER series, 1, -1) + if(u > lag(u) OVER series, 1, -1) AS weather_change_pattern
    FROM archive
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_time, obs_id)
)
SELECT region_code, ['冬季', '春季', '夏季', '秋季'][quarter(obs_time)] AS season, weather_change_pattern,
    count(*) AS n_rows, count(*) FILTER (next_prcp > 0) AS n_next_wet,
    avg((next_prcp > 0)::INT) AS wet_share, avg(greatest(next_prcp, 0)) AS next_prcp_mean
FROM patterns LEFT JOIN stations USING (station_id)
WHERE next_prcp IS NOT NULL
GROUP BY ALL
