-- The key features that each station would keep if loaded alone.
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
checked AS (
    SELECT *, 100 * count(x) OVER own >= 60 * count(*) OVER own AS is_available
    FROM cells
    WINDOW own AS (PARTITION BY station_id, column_name)
),
per_row AS (
    SELECT station_id, obs_id, bool_and(x IS NOT NULL OR NOT is_available) AS is_complete,
        coalesce(list(
            column_name ORDER BY list_position(['t', 'u', 'p', 'ff10', 'prcp'], column_name)
        ) FILTER (is_available), []) AS key_features
    FROM checked GROUP BY ALL
)
SELECT station_id, key_features, list_contains(key_features, 'prcp') AS has_target,
    list_has_all(key_features, ['t', 'u', 'p']) AS has_patterns,
    (10 * len(key_features) + has_patterns::INT)::INT AS step_width,
    count(*) FILTER (is_complete) AS n_complete_rows
FROM per_row
GROUP BY station_id, key_features
