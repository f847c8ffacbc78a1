-- The archive's daily measurements, with gaps filled from the day's newest summary.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(tavg), NULL, tavg) AS tavg, if(isnan(tmin), NULL, tmin) AS tmin,
        if(isnan(tmax), NULL, tmax) AS tmax, if(isnan(prcp), NULL, prcp) AS prcp,
        if(isnan(wspd), NULL, wspd) AS wspd
    FROM observations
),
summaries AS (
    SELECT summary_id, station_id, received_at,
        if(isnan(tavg), NULL, tavg) AS tavg, if(isnan(tmin), NULL, tmin) AS tmin,
        if(isnan(tmax), NULL, tmax) AS tmax, if(isnan(prcp), NULL, prcp) AS prcp,
        if(isnan(wspd), NULL, wspd) AS wspd, if(isnan(wdir), NULL, wdir) AS wdir,
        if(isnan(wpgt), NULL, wpgt) AS wpgt, if(isnan(snow), NULL, snow) AS snow,
        CASE WHEN regexp_full_match(trim(time_text), '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            THEN try_cast(trim(time_text) AS TIMESTAMP) END AS obs_time
    FROM daily_summaries
),
newest AS (
    SELECT *, obs_time::DATE AS obs_day
    FROM summaries
    WHERE station_id IS NOT NULL AND obs_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_day ORDER BY received_at DESC, summary_id DESC
    ) = 1
)
SELECT obs_id, a.station_id, a.obs_time,
    coalesce(a.tavg, d.tavg) AS tavg,
    coalesce(a.tmin, d.tmin) AS tmin,
    coalesce(a.tmax, d.tmax) AS tmax,
    coalesce(a.prcp, d.prcp) AS prcp,
    coalesce(a.wspd, d.wspd) AS wspd,
    (a.tavg IS NULL AND d.tavg IS NOT NULL)::INT
        + (a.tmin IS NULL AND d.tmin IS NOT NULL)::INT
        + (a.tmax IS NULL AND d.tmax IS NOT NULL)::INT
        + (a.prcp IS NULL AND d.prcp IS NOT NULL)::INT
        + (a.wspd IS NULL AND d.wspd IS NOT NULL)::INT AS n_filled
FROM archive a
LEFT JOIN newest d ON d.station_id = a.station_id AND d.obs_day = a.obs_time::DATE
