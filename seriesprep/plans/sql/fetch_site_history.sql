-- Each request's nearest station, found by trying them all, and its days in the period.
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
usable AS (
    SELECT station_id, obs_time::DATE AS day, prcp FROM summaries WHERE obs_time IS NOT NULL
),
nearest AS (
    SELECT request_id, station_id,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(s.lat - r.lat) / 2), 2)
            + cos(radians(r.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - r.lon) / 2), 2)
        ))) AS distance_km
    FROM (FROM site_requests WHERE abs(lat) <= 90 AND abs(lon) <= 180) r
    JOIN (FROM stations WHERE abs(lat) <= 90 AND abs(lon) <= 180) s
        ON (isnan(r.alt - s.alt) OR abs(r.alt - s.alt) <= 350) IS NOT FALSE
    WHERE distance_km <= 35 AND station_id IN (SELECT station_id FROM usable)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance_km, station_id) = 1
)
SELECT request_id, n.station_id, distance_km, count(day) AS n_rows,
    min(day) AS first_day, max(day) AS last_day, avg(prcp) AS prcp_mean, max(prcp) AS prcp_max
FROM site_requests
LEFT JOIN nearest n USING (request_id)
LEFT JOIN usable u ON u.station_id = n.station_id
    AND day BETWEEN coalesce(start_day, '-infinity') AND coalesce(end_day, 'infinity')
GROUP BY ALL
