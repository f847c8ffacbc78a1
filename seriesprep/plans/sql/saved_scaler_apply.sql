-- Live readings on the scales of the archive.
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
    FROM cells GROUP BY ALL
),
messages AS (
    SELECT DISTINCT message_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(u), NULL, u) AS u,
        if(isnan(p), NULL, p) AS p, if(isnan(ff10), NULL, ff10) AS ff10,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM live_readings
    WHERE station_id IS NOT NULL AND obs_time IS NOT NULL
),
readings AS (
    SELECT * FROM messages UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, u, p, ff10, prcp)
    )
)
SELECT message_id, station_id, obs_time,
    max((x - lowest) / span) FILTER (column_name = 't') AS t_scaled,
    max((x - lowest) / span) FILTER (column_name = 'u') AS u_scaled,
    max((x - lowest) / span) FILTER (column_name = 'p') AS p_scaled,
    max((x - lowest) / span) FILTER (column_name = 'ff10') AS ff10_scaled,
    max((x - lowest) / span) FILTER (column_name = 'prcp') AS prcp_scaled,
    max(x) FILTER (column_name = 'prcp' AND span IS NOT NULL) AS prcp_restored
FROM readings LEFT JOIN scalers USING (station_id, column_name)
GROUP BY ALL
