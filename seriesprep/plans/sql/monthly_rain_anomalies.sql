-- Each month of each year against that month over all years.
WITH rain AS (
    SELECT station_id, year(obs_time)::INT AS year, month(obs_time)::INT AS month,
        greatest(prcp, 0) AS x
    FROM observations WHERE NOT isnan(prcp)
),
normals AS (
    SELECT station_id, month, avg(x) AS normal_mean, stddev_samp(x) AS normal_std FROM rain GROUP BY ALL
)
SELECT station_id, year, month, count(*) AS n_values, avg(x) AS prcp_mean, normal_mean, normal_std,
    prcp_mean - normal_mean AS anomaly,
    if(normal_std >= 1e-9, anomaly / normal_std, NULL) AS anomaly_score
FROM rain JOIN normals USING (station_id, month)
GROUP BY station_id, year, month, normal_mean, normal_std
