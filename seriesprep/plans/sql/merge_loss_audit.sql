-- Per station, the rows that the merge loses or multiplies.
WITH reports AS (
    SELECT station_id, remark, received_at,
        if(isnan(t), NULL, t) AS t, if(isnan(po), NULL, po) AS po,
        if(isnan(p), NULL, p) AS p, if(isnan(u), NULL, u) AS u,
        if(isnan(ff10), NULL, ff10) AS ff10,
        CASE WHEN regexp_full_match(trim(date_text), '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            THEN try_cast(trim(date_text) AS TIMESTAMP) END AS obs_time
    FROM station_reports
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
times AS (
    SELECT station_id, obs_time, r, s
    FROM (SELECT station_id, obs_time, count(*) AS r FROM reports GROUP BY ALL)
    FULL JOIN (SELECT station_id, obs_time, count(*) AS s FROM summaries GROUP BY ALL)
        USING (station_id, obs_time)
)
SELECT station_id,
    coalesce(sum(r), 0)::BIGINT AS n_reports,
    coalesce(sum(r) FILTER (obs_time IS NULL), 0)::BIGINT AS n_reports_invalid,
    coalesce(sum(r) FILTER (obs_time IS NOT NULL AND s IS NULL), 0)::BIGINT AS n_reports_unmatched,
    coalesce(sum(s), 0)::BIGINT AS n_summaries,
    coalesce(sum(s) FILTER (obs_time IS NULL), 0)::BIGINT AS n_summaries_invalid,
    coalesce(sum(s) FILTER (obs_time IS NOT NULL AND r IS NULL), 0)::BIGINT AS n_summaries_unmatched,
    count(r * s) AS n_matched_times,
    coalesce(sum(r * s), 0)::BIGINT AS n_merged
FROM times
GROUP BY station_id
