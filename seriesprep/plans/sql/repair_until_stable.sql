-- What ten passes of the median repair make of each outlier.
WITH RECURSIVE archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(u), NULL, u) AS u,
        if(isnan(p), NULL, p) AS p, if(isnan(ff10), NULL, ff10) AS ff10
    FROM observations
),
cells AS (
    SELECT * FROM archive UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, u, p, ff10)
    )
),
fences AS (
    SELECT station_id, column_name,
        round(q[1] - 1.5 * (q[2] - q[1]), 9) AS lower_fence,
        round(q[2] + 1.5 * (q[2] - q[1]), 9) AS upper_fence
    FROM (SELECT station_id, column_name, quantile_cont(x, [0.25, 0.75]) AS q FROM cells GROUP BY ALL)
),
passes AS (
    SELECT obs_id, station_id, obs_time, column_name, lower_fence, upper_fence,
        x AS original_value, x, 0 AS n_changes, 0 AS pass
    FROM cells JOIN fences USING (station_id, column_name)
    UNION ALL
    SELECT obs_id, station_id, obs_time, column_name, lower_fence, upper_fence,
        original_value, next_x, n_changes + (next_x IS DISTINCT FROM x)::INT, pass + 1
    FROM (
        SELECT *, if(x < lower_fence OR x > upper_fence,
            round(median(x) OVER (series ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING), 9), x) AS next_x
        FROM passes
        WHERE pass < 10
        WINDOW series AS (PARTITION BY station_id, column_name ORDER BY obs_time, obs_id)
    )
)
SELECT obs_id, station_id, obs_time, column_name, original_value, x AS final_value, n_changes,
    x < lower_fence OR x > upper_fence AS still_outlier
FROM passes
WHERE pass = 10 AND (original_value < lower_fence OR original_value > upper_fence)
