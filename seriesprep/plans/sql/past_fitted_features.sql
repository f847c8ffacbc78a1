-- All rows filled, scaled and flagged by statistics of the past alone.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(u), NULL, u) AS u,
        if(isnan(p), NULL, p) AS p, if(isnan(ff10), NULL, ff10) AS ff10,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
cells AS (
    SELECT * FROM archive UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, u, p, ff10, prcp)
    )
),
scalers AS (
    SELECT station_id, column_name, avg(x) AS mean, min(x) AS lowest,
        if(max(x) = min(x), 1, max(x) - min(x)) AS span
    FROM cells WHERE obs_time < '2023-10-01' GROUP BY ALL
),
thresholds AS (
    SELECT station_id, round(quantile_cont(prcp, 0.95), 9) AS threshold
    FROM archive WHERE obs_time < '2023-10-01' GROUP BY ALL
)
SELECT obs_id, station_id, obs_time, obs_time < '2023-10-01' AS in_fit_period,
    max((coalesce(x, mean) - lowest) / span) FILTER (column_name = 't') AS t_scaled,
    max((coalesce(x, mean) - lowest) / span) FILTER (column_name = 'u') AS u_scaled,
    max((coalesce(x, mean) - lowest) / span) FILTER (column_name = 'p') AS p_scaled,
    max((coalesce(x, mean) - lowest) / span) FILTER (column_name = 'ff10') AS ff10_scaled,
    max((coalesce(x, mean) - lowest) / span) FILTER (column_name = 'prcp') AS prcp_scaled,
    count(*) FILTER (column_name = 'prcp' AND x > threshold)::INT AS is_extreme_rain
FROM cells
LEFT JOIN scalers USING (station_id, column_name)
LEFT JOIN thresholds USING (station_id)
GROUP BY ALL
