-- The newest summary of each station and day.
WITH summaries AS (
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
SELECT station_id, obs_day, summary_id, tavg, tmin, tmax, prcp, wspd, wdir, wpgt, snow, received_at
FROM newest
