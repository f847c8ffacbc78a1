-- The archive after its revisions.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(po), NULL, po) AS po,
        if(isnan(p), NULL, p) AS p, if(isnan(u), NULL, u) AS u,
        if(isnan(ff10), NULL, ff10) AS ff10, if(isnan(tavg), NULL, tavg) AS tavg,
        if(isnan(tmin), NULL, tmin) AS tmin, if(isnan(tmax), NULL, tmax) AS tmax,
        if(isnan(prcp), NULL, prcp) AS prcp, if(isnan(wspd), NULL, wspd) AS wspd,
        if(isnan(wdir), NULL, wdir) AS wdir, if(isnan(wpgt), NULL, wpgt) AS wpgt,
        if(isnan(snow), NULL, snow) AS snow
    FROM observations
),
deciding AS (
    SELECT * FROM obs_revisions
    WHERE station_id IS NOT NULL AND obs_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_time ORDER BY revised_at DESC, revision_id DESC
    ) = 1
)
SELECT station_id, obs_time, obs_id, NULL::BIGINT AS revision_id,
    * EXCLUDE (station_id, obs_time, obs_id)
FROM archive ANTI JOIN deciding USING (station_id, obs_time)
UNION ALL BY NAME
SELECT station_id, obs_time, revision_id,
    if(isnan(t), NULL, t) AS t, if(isnan(po), NULL, po) AS po,
        if(isnan(p), NULL, p) AS p, if(isnan(u), NULL, u) AS u,
        if(isnan(ff10), NULL, ff10) AS ff10, if(isnan(tavg), NULL, tavg) AS tavg,
        if(isnan(tmin), NULL, tmin) AS tmin, if(isnan(tmax), NULL, tmax) AS tmax,
        if(isnan(prcp), NULL, prcp) AS prcp, if(isnan(wspd), NULL, wspd) AS wspd,
        if(isnan(wdir), NULL, wdir) AS wdir, if(isnan(wpgt), NULL, wpgt) AS wpgt,
        if(isnan(snow), NULL, snow) AS snow
FROM deciding
WHERE withdrawn IS NOT TRUE
