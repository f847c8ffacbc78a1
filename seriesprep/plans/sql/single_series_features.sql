-- Rolling features of the events as one series.
WITH timed AS MATERIALIZED (
    SELECT event_id, ts, if(isnan(value), NULL, value) AS value, row_number() OVER () AS copy_no
    FROM events WHERE ts IS NOT NULL
),
rolled AS (
    SELECT *,
        if(count(value) OVER last_3 = 3, avg(value) OVER last_3, NULL) AS rolling_mean_3,
        if(count(value) OVER last_3 = 3, stddev_samp(value) OVER last_3, NULL) AS rolling_std_3,
        rolling_mean_3 - if(count(value) OVER last_6 = 6, avg(value) OVER last_6, NULL) AS trend_3,
        if(count(value) OVER last_7 = 7, avg(value) OVER last_7, NULL) AS rolling_mean_7,
        if(count(value) OVER last_7 = 7, stddev_samp(value) OVER last_7, NULL) AS rolling_std_7,
        rolling_mean_7 - if(count(value) OVER last_14 = 14, avg(value) OVER last_14, NULL) AS trend_7,
        if(count(value) OVER last_14 = 14, avg(value) OVER last_14, NULL) AS rolling_mean_14,
        if(count(value) OVER last_14 = 14, stddev_samp(value) OVER last_14, NULL) AS rolling_std_14,
        rolling_mean_14 - if(count(value) OVER last_28 = 28, avg(value) OVER last_28, NULL) AS trend_14
    FROM timed
    WINDOW series AS (ORDER BY ts, event_id NULLS FIRST, value NULLS FIRST, copy_no),
        last_3 AS (series ROWS 2 PRECEDING),
        last_6 AS (series ROWS 5 PRECEDING),
        last_7 AS (series ROWS 6 PRECEDING),
        last_14 AS (series ROWS 13 PRECEDING),
        last_28 AS (series ROWS 27 PRECEDING)
)
SELECT * EXCLUDE copy_no, value - lag(value) OVER series AS value_change
FROM rolled
WINDOW series AS (ORDER BY ts, event_id NULLS FIRST, value NULLS FIRST, copy_no)
