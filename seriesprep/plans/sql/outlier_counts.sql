-- Values that are too low and too high, per station and measurement.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(po), NULL, po) AS po,
        if(isnan(p), NULL, p) AS p, if(isnan(u), NULL, u) AS u,
        if(isnan(ff10), NULL, ff10) AS ff10, if(isnan(tavg), NULL, tavg) AS tavg,
        if(isnan(tmin), NULL, tmin) AS tmin, if(isnan(tmax), NULL, tmax) AS tmax,
        if(isnan(prcp), NULL, prcp) AS prcp, if(isnan(wspd), NULL, wspd) AS wspd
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
),
cells AS (
    SELECT * FROM fenced UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, po, p, u, ff10, tavg, tmin, tmax, prcp, wspd)
    )
),
fences AS (
    SELECT station_id, column_name,
        round(q[1] - 1.5 * (q[2] - q[1]), 9) AS lower_fence,
        round(q[2] + 1.5 * (q[2] - q[1]), 9) AS upper_fence
    FROM (SELECT station_id, column_name, quantile_cont(x, [0.25, 0.75]) AS q FROM cells GROUP BY ALL)
)
SELECT station_id, column_name, count(x) AS n_values,
    count(*) FILTER (x < if(column_name = 'prcp', 0, lower_fence)) AS n_low,
    count(*) FILTER (x > if(column_name = 'prcp', fence, upper_fence)) AS n_high
FROM cells JOIN fences USING (station_id, column_name)
GROUP BY station_id, column_name
