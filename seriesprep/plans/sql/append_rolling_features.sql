-- Rolling features of the live messages, rebuilt over each station's whole series.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(u), NULL, u) AS u,
        if(isnan(p), NULL, p) AS p, if(isnan(ff10), NULL, ff10) AS ff10,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
messages AS (
    SELECT DISTINCT message_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(u), NULL, u) AS u,
        if(isnan(p), NULL, p) AS p, if(isnan(ff10), NULL, ff10) AS ff10,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM live_readings
    WHERE station_id IS NOT NULL AND obs_time IS NOT NULL
),
together AS (
    FROM archive UNION ALL BY NAME FROM messages
),
cells AS (
    SELECT * FROM together UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, u, p, ff10, prcp)
    )
),
rolled AS (
    SELECT *,
        if(count(x) OVER last_3 = 3, avg(x) OVER last_3, NULL) AS rolling_mean_3,
        if(count(x) OVER last_3 = 3, stddev_samp(x) OVER last_3, NULL) AS rolling_std_3,
        rolling_mean_3 - if(count(x) OVER last_6 = 6, avg(x) OVER last_6, NULL) AS trend_3,
        if(count(x) OVER last_7 = 7, avg(x) OVER last_7, NULL) AS rolling_mean_7,
        if(count(x) OVER last_7 = 7, stddev_samp(x) OVER last_7, NULL) AS rolling_std_7,
        rolling_mean_7 - if(count(x) OVER last_14 = 14, avg(x) OVER last_14, NULL) AS trend_7,
        if(count(x) OVER last_14 = 14, avg(x) OVER last_14, NULL) AS rolling_mean_14,
        if(count(x) OVER last_14 = 14, stddev_samp(x) OVER last_14, NULL) AS rolling_std_14,
        rolling_mean_14 - if(count(x) OVER last_28 = 28, avg(x) OVER last_28, NULL) AS trend_14
    FROM cells
    WINDOW series AS (
            PARTITION BY station_id, column_name ORDER BY obs_id IS NULL, obs_time, obs_id, message_id
        ),
        last_3 AS (series ROWS 2 PRECEDING),
        last_6 AS (series ROWS 5 PRECEDING),
        last_7 AS (series ROWS 6 PRECEDING),
        last_14 AS (series ROWS 13 PRECEDING),
        last_28 AS (series ROWS 27 PRECEDING)
    QUALIFY message_id IS NOT NULL
)
PIVOT rolled ON column_name IN ('t', 'u', 'p', 'ff10', 'prcp')
USING
    first(rolling_mean_3) AS rolling_mean_3,
    first(rolling_std_3) AS rolling_std_3,
    first(trend_3) AS trend_3,
    first(rolling_mean_7) AS rolling_mean_7,
    first(rolling_std_7) AS rolling_std_7,
    first(trend_7) AS trend_7,
    first(rolling_mean_14) AS rolling_mean_14,
    first(rolling_std_14) AS rolling_std_14,
    first(trend_14) AS trend_14
GROUP BY message_id, station_id, obs_time
