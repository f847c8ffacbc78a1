-- Per station: the sizes of its prepared data, its scaled rainfall and its extremes.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(u), NULL, u) AS u,
        if(isnan(p), NULL, p) AS p, if(isnan(ff10), NULL, ff10) AS ff10,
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
),
flagged AS (
    SELECT *, prcp > fence AS is_extreme FROM fenced
),
cells AS (
    SELECT * FROM flagged UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, u, p, ff10, prcp)
    )
),
filled AS (
    SELECT * REPLACE (coalesce(x, avg(x) OVER (PARTITION BY station_id, column_name)) AS x)
    FROM cells
),
scaled AS (
    SELECT * REPLACE (
        if(max(x) OVER own - min(x) OVER own < 1e-9, 0,
            (x - min(x) OVER own) / (max(x) OVER own - min(x) OVER own)) AS x
    ), row_number() OVER (own ORDER BY obs_time, obs_id) AS place
    FROM filled
    WHERE station_id NOT IN (SELECT station_id FROM filled WHERE x IS NULL)
    WINDOW own AS (PARTITION BY station_id, column_name)
)
SELECT station_id, count(x) AS n_feature_rows, greatest(count(x) - 14, 0) AS n_sequences,
    avg(x) AS prcp_mean, stddev_samp(x) AS prcp_std, min(x) AS prcp_min,
    quantile_cont(x, 0.25) AS prcp_q1, quantile_cont(x, 0.5) AS prcp_median,
    quantile_cont(x, 0.75) AS prcp_q3, max(x) AS prcp_max, count(*) FILTER (is_extreme) AS n_extreme
FROM (SELECT DISTINCT station_id FROM archive)
LEFT JOIN (FROM scaled WHERE column_name = 'prcp' AND place > 27) USING (station_id)
GROUP BY station_id
