-- Every maximal run of wet or of dry rows.
WITH kinds AS (
    SELECT obs_id, station_id, obs_time, prcp, if(prcp > 0, 'wet', 'dry') AS spell_kind,
        row_number() OVER series AS place,
        lead(obs_id) OVER series IS NULL AS is_last,
        place - row_number() OVER (PARTITION BY station_id, prcp > 0 ORDER BY obs_time, obs_id) AS run
    FROM observations
    WHERE prcp >= 0 AND NOT isnan(prcp)
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_time, obs_id)
)
SELECT arg_min(obs_id, place) AS first_obs_id, station_id, spell_kind,
    min(obs_time) AS start_time, max(obs_time) AS end_time, count(*) AS n_rows,
    sum(prcp) AS prcp_total, max(prcp) AS prcp_max, bool_or(is_last) AS is_open
FROM kinds
GROUP BY station_id, spell_kind, run
