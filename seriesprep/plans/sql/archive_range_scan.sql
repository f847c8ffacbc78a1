-- The observations of lowland stations within one period.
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
)
SELECT obs_id, station_id, station_name, archive.* EXCLUDE (obs_id, station_id)
FROM archive JOIN stations USING (station_id)
WHERE alt < 500 AND obs_time::DATE BETWEEN '2022-07-01' AND '2023-09-30'
