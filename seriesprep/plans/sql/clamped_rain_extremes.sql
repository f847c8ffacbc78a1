-- Clamped rainfall, and whether it is extreme for its station and month.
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
SELECT obs_id, station_id, obs_time, if(prcp < 0, 0, prcp) AS prcp_clamped,
    (prcp < 0) IS TRUE AS was_negative, fence, (prcp_clamped > fence) IS TRUE AS is_extreme_rainfall
FROM fenced
