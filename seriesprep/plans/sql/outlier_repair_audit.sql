-- Every outlying cell with its fences and its repair.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(po), NULL, po) AS po,
        if(isnan(p), NULL, p) AS p, if(isnan(u), NULL, u) AS u,
        if(isnan(ff10), NULL, ff10) AS ff10, if(isnan(tavg), NULL, tavg) AS tavg,
        if(isnan(tmin), NULL, tmin) AS tmin, if(isnan(tmax), NULL, tmax) AS tmax,
        if(isnan(wspd), NULL, wspd) AS wspd
    FROM observations
),
cells AS (
    SELECT * FROM archive UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, po, p, u, ff10, tavg, tmin, tmax, wspd)
    )
),
fences AS (
    SELECT station_id, column_name,
        round(q[1] - 1.5 * (q[2] - q[1]), 9) AS lower_fence,
        round(q[2] + 1.5 * (q[2] - q[1]), 9) AS upper_fence
    FROM (SELECT station_id, column_name, quantile_cont(x, [0.25, 0.75]) AS q FROM cells GROUP BY ALL)
)
SELECT obs_id, station_id, obs_time, column_name, x AS original_value, lower_fence, upper_fence,
    median(x) OVER (series ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS repaired_value
FROM cells JOIN fences USING (station_id, column_name)
WINDOW series AS (PARTITION BY station_id, column_name ORDER BY obs_time, obs_id)
QUALIFY x < lower_fence OR x > upper_fence
