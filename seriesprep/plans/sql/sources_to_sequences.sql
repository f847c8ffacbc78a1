-- Per station: its pairs, feature rows, sequences and labels.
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
pairs AS (
    SELECT station_id, obs_time,
        row_number() OVER (station ORDER BY obs_time, summary_id) AS place,
        least(count(t) OVER station, count(u) OVER station, count(p) OVER station,
            count(prcp) OVER station) > 0 AS is_usable,
        is_usable AND place > 41 AS is_label,
        max(prcp) OVER station - min(prcp) OVER station AS span,
        coalesce(prcp, avg(prcp) OVER station) - min(prcp) OVER station AS height
    FROM reports JOIN summaries USING (station_id, obs_time)
    WINDOW station AS (PARTITION BY station_id)
)
SELECT station_id, count(*) AS n_merged,
    count(*) FILTER (is_usable AND place > 27) AS n_feature_rows,
    count(*) FILTER (is_label) AS n_sequences,
    avg(if(span < 1e-9, 0, height / span)) FILTER (is_label) AS label_mean,
    min(obs_time) FILTER (is_label) AS first_label_time,
    max(obs_time) FILTER (is_label) AS last_label_time
FROM pairs
GROUP BY station_id
