-- Moments, extremes and quartiles per station and measurement.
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
cells AS (
    SELECT * FROM archive UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, po, p, u, ff10, tavg, tmin, tmax, prcp, wspd, wdir, wpgt, snow)
    )
)
SELECT station_id, column_name, count(x) AS n_values, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells
GROUP BY ALL
