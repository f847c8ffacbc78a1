-- The days on which extreme rain hit several stations of one region.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
rain_fences AS (
    SELECT station_id, month, round(q[2] + 3 * (q[2] - q[1]), 9) AS fence
    FROM (
        SELECT station_id, month(obs_time) AS month,
            quantile_cont(greatest(prcp, 0), [0.25, 0.75]) AS q
        FROM archive WHERE prcp IS NOT NULL GROUP BY ALL
    )
),
fenced AS (
    SELECT a.*, f.fence
    FROM archive a
    LEFT JOIN rain_fences f ON f.station_id = a.station_id AND f.month = month(a.obs_time)
)
SELECT region_code, obs_time::DATE AS obs_day, count(DISTINCT station_id) AS n_reporting,
    count(DISTINCT station_id) FILTER (prcp > fence) AS n_extreme, max(prcp) AS prcp_max
FROM fenced JOIN stations USING (station_id)
WHERE prcp IS NOT NULL AND region_code IS NOT NULL
GROUP BY ALL
HAVING n_extreme >= 2
