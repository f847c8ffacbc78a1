-- Each key feature's correlation with the rainfall up to 14 rows later.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(u), NULL, u) AS u,
        if(isnan(p), NULL, p) AS p, if(isnan(ff10), NULL, ff10) AS ff10,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
lagged AS (
    SELECT station_id, t, u, p, ff10, unnest(range(15))::INT AS lag_rows,
        list(prcp) OVER (series ROWS BETWEEN CURRENT ROW AND 14 FOLLOWING) AS later
    FROM archive
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_time, obs_id)
),
cells AS (
    SELECT * FROM lagged UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, u, p, ff10)
    )
),
pairs AS (
    SELECT station_id, column_name AS feature, lag_rows,
        if(later[lag_rows + 1] IS NULL, NULL, x) AS x, if(x IS NULL, NULL, later[lag_rows + 1]) AS y
    FROM cells
)
SELECT station_id, feature, lag_rows, count(x) AS n_pairs,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    abs(correlation) AS weight
FROM pairs
GROUP BY station_id, feature, lag_rows
