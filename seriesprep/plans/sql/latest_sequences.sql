-- Each station's newest 14 steps of 51 scaled values.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(u), NULL, u) AS u,
        if(isnan(p), NULL, p) AS p, if(isnan(ff10), NULL, ff10) AS ff10,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
cells AS (
    SELECT * FROM archive UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, u, p, ff10, prcp)
    )
),
filled AS (
    SELECT * REPLACE (coalesce(x, avg(x) OVER (PARTITION BY station_id, column_name)) AS x)
    FROM cells
),
scaled AS (
    SELECT * REPLACE (
        if(max(x) OVER own - min(x) OVER own < 1e-9, 0,
            (x - min(x) OVER own) / (max(x) OVER own - min(x) OVER own)) AS x
    ), row_number() OVER (own ORDER BY obs_time, obs_id) AS place
    FROM filled
    WHERE station_id NOT IN (SELECT station_id FROM filled WHERE x IS NULL)
    WINDOW own AS (PARTITION BY station_id, column_name)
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
    FROM scaled
    WINDOW series AS (PARTITION BY station_id, column_name ORDER BY obs_time, obs_id),
        last_3 AS (series ROWS 2 PRECEDING),
        last_6 AS (series ROWS 5 PRECEDING),
        last_7 AS (series ROWS 6 PRECEDING),
        last_14 AS (series ROWS 13 PRECEDING),
        last_28 AS (series ROWS 27 PRECEDING)
),
gathered AS (
    SELECT obs_id, station_id, obs_time, place,
        list(x ORDER BY rank) AS plain,
        flatten(list([
            rolling_mean_3, rolling_std_3, trend_3,
            rolling_mean_7, rolling_std_7, trend_7,
            rolling_mean_14, rolling_std_14, trend_14
        ] ORDER BY rank)) AS derived
    FROM (SELECT *, list_position(['t', 'u', 'p', 'ff10', 'prcp'], column_name) AS rank FROM rolled)
    GROUP BY ALL
),
steps AS (
    SELECT *, plain || derived || [plain[3] - lag(plain[3]) OVER series] AS step
    FROM gathered
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_time, obs_id)
    QUALIFY place > 27
)
SELECT station_id, min(obs_time) AS start_time, max(obs_time) AS end_time,
    list(step ORDER BY place) AS sequence
FROM (FROM steps QUALIFY place > max(place) OVER (PARTITION BY station_id) - 14)
GROUP BY station_id
HAVING count(*) = 14
