-- The missing cells of each row.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(po), NULL, po) AS po,
        if(isnan(p), NULL, p) AS p, if(isnan(u), NULL, u) AS u,
        if(isnan(ff10), NULL, ff10) AS ff10, if(isnan(tavg), NULL, tavg) AS tavg,
        if(isnan(tmin), NULL, tmin) AS tmin, if(isnan(tmax), NULL, tmax) AS tmax,
        if(isnan(prcp), NULL, prcp) AS prcp, if(isnan(wspd), NULL, wspd) AS wspd
    FROM observations
)
SELECT obs_id, station_id, obs_time,
    list_where(
        ['t', 'po', 'p', 'u', 'ff10', 'tavg', 'tmin', 'tmax', 'prcp', 'wspd'],
        [x IS NULL FOR x IN [t, po, p, u, ff10, tavg, tmin, tmax, prcp, wspd]]
    ) AS missing_columns,
    len(missing_columns)::INT AS n_missing, n_missing = 0 AS is_complete
FROM archive
