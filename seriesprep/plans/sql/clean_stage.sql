-- The archive with its outliers repaired and its rain statistics added.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(po), NULL, po) AS po,
        if(isnan(p), NULL, p) AS p, if(isnan(u), NULL, u) AS u,
        if(isnan(ff10), NULL, ff10) AS ff10, if(isnan(tavg), NULL, tavg) AS tavg,
        if(isnan(tmin), NULL, tmin) AS tmin, if(isnan(tmax), NULL, tmax) AS tmax,
        if(isnan(prcp), NULL, prcp) AS prcp, if(isnan(wspd), NULL, wspd) AS wspd
    FROM observations
),
cells AS (
    SELECT * FROM archive UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, po, p, u, ff10, tavg, tmin, tmax, prcp, wspd)
    )
),
fences AS (
    SELECT station_id, column_name,
        round(q[1] - 1.5 * (q[2] - q[1]), 9) AS lower_fence,
        round(q[2] + 1.5 * (q[2] - q[1]), 9) AS upper_fence
    FROM (SELECT station_id, column_name, quantile_cont(x, [0.25, 0.75]) AS q FROM cells GROUP BY ALL)
),
repaired AS (
    SELECT obs_id, station_id, obs_time, column_name,
        if(column_name <> 'prcp' AND (x < lower_fence OR x > upper_fence),
            median(x) OVER (series ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING), x) AS x
    FROM cells JOIN fences USING (station_id, column_name)
    WINDOW series AS (PARTITION BY station_id, column_name ORDER BY obs_time, obs_id)
),
measurements AS (
    PIVOT repaired ON column_name IN (
        't', 'po', 'p', 'u', 'ff10', 'tavg', 'tmin', 'tmax', 'prcp', 'wspd'
    )
    USING first(x) GROUP BY obs_id, station_id, obs_time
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
percentiles AS (
    SELECT station_id, month, list_distinct([round(edge, 9) FOR edge IN q]) AS edges
    FROM (
        SELECT station_id, month(obs_time) AS month,
            quantile_cont(prcp, [k / 100 FOR k IN range(101)]) AS q
        FROM archive GROUP BY ALL
    )
),
streaks AS (
    SELECT * EXCLUDE (n_dry, n_wet),
        count(*) FILTER (prcp > 0) OVER (
            PARTITION BY station_id, n_dry ORDER BY obs_time, obs_id
        ) AS continuous_rain_days,
        count(*) FILTER (prcp = 0) OVER (
            PARTITION BY station_id, n_wet ORDER BY obs_time, obs_id
        ) AS continuous_dry_days
    FROM (
        SELECT *,
            count(*) FILTER (prcp = 0) OVER series AS n_dry,
            count(*) FILTER (prcp > 0) OVER series AS n_wet
        FROM fenced
        WINDOW series AS (PARTITION BY station_id ORDER BY obs_time, obs_id)
    )
)
SELECT m.*, (s.prcp > fence) IS TRUE AS is_extreme_rainfall,
    if(s.prcp IS NOT NULL AND len(edges) > 1,
        greatest(len([1 FOR edge IN edges IF edge < s.prcp]) - 1, 0), NULL)::INT AS rainfall_percentile,
    avg(s.prcp) OVER same_month AS monthly_rain_mean,
    stddev_samp(s.prcp) OVER same_month AS monthly_rain_std,
    count(*) FILTER (s.prcp > 0) OVER same_month AS monthly_rain_days,
    continuous_rain_days, continuous_dry_days
FROM measurements m
JOIN streaks s USING (obs_id)
JOIN percentiles e ON e.station_id = s.station_id AND e.month = month(s.obs_time)
WINDOW same_month AS (PARTITION BY e.station_id, e.month)
