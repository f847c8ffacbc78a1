-- Labelled sequences of complete observations in physical units.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(u), NULL, u) AS u,
        if(isnan(p), NULL, p) AS p, if(isnan(ff10), NULL, ff10) AS ff10,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
complete AS (
    SELECT *, obs_time::DATE - lag(obs_time::DATE) OVER series = 1 AS follows
    FROM archive
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_time, obs_id)
)
SELECT obs_id AS label_obs_id, station_id,
    lag(obs_time, 14) OVER series AS start_time,
    lag(obs_time) OVER series AS end_time,
    obs_time AS label_time,
    list([t, u, p, ff10, prcp]) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS sequence,
    prcp AS label,
    bool_and(follows) OVER (series ROWS 13 PRECEDING) AS is_daily
FROM complete
WINDOW series AS (PARTITION BY station_id ORDER BY obs_time, obs_id)
QUALIFY start_time IS NOT NULL
