-- The monthly rain statistics of the revised archive, computed in full.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
deciding AS (
    SELECT * FROM obs_revisions
    WHERE station_id IS NOT NULL AND obs_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_time ORDER BY revised_at DESC, revision_id DESC
    ) = 1
),
revised AS (
    SELECT station_id, month(obs_time)::INT AS month, prcp
    FROM archive ANTI JOIN deciding USING (station_id, obs_time)
    UNION ALL
    SELECT station_id, month(obs_time)::INT, if(isnan(prcp), NULL, prcp)
    FROM deciding WHERE withdrawn IS NOT TRUE
)
SELECT station_id, month, count(*) AS n_rows,
    avg(prcp) AS monthly_rain_mean, stddev_samp(prcp) AS monthly_rain_std,
    count(*) FILTER (prcp > 0) AS monthly_rain_days,
    EXISTS (
        FROM deciding d WHERE d.station_id = r.station_id AND month(d.obs_time) = r.month
    ) AS refreshed
FROM revised r
GROUP BY station_id, month
