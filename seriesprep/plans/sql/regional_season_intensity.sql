-- The distribution of rain classes per region and season.
WITH classes AS (
    SELECT region_code, ['冬季', '春季', '夏季', '秋季'][quarter(obs_time)] AS season,
        CASE WHEN prcp <= 0 THEN '无降水' WHEN prcp <= 10 THEN '小雨' WHEN prcp <= 25 THEN '中雨'
            WHEN prcp <= 50 THEN '大雨' WHEN prcp > 50 THEN '暴雨' END AS rain_intensity,
        count(*) AS n_rows, count(DISTINCT station_id) AS n_stations
    FROM observations LEFT JOIN stations USING (station_id)
    WHERE NOT isnan(prcp)
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY region_code, season) AS row_share
FROM classes
