-- Each station's yearly rain indices.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
thresholds AS (
    SELECT station_id, round(quantile_cont(prcp, 0.95), 9) AS threshold FROM archive GROUP BY ALL
),
streaks AS (
    SELECT * EXCLUDE (n_dry, n_wet),
        count(*) FILTER (prcp > 0) OVER (
            PARTITION BY station_id, n_dry ORDER BY obs_time, obs_id
        ) AS continuous_rain_days,
        count(*) FILTER (prcp = 0) OVER (
            PARTITION BY station_id, n_wet ORDER BY obs_time, obs_id
        ) AS continuous_dry_days
    FROM (
        SELECT *,
            count(*) FILTER (prcp = 0) OVER series AS n_dry,
            count(*) FILTER (prcp > 0) OVER series AS n_wet
        FROM archive
        WINDOW series AS (PARTITION BY station_id ORDER BY obs_time, obs_id)
    )
),
framed AS (
    SELECT *, if(count(prcp) OVER last_7 = 7, sum(prcp) OVER last_7, NULL) AS sum_7
    FROM streaks
    WINDOW last_7 AS (PARTITION BY station_id ORDER BY obs_time, obs_id ROWS 6 PRECEDING)
)
SELECT station_id, year(obs_time)::INT AS year, count(*) FILTER (prcp > 0) AS n_wet,
    coalesce(sum(prcp) FILTER (prcp > 0), 0) AS prcp_total,
    count(*) FILTER (prcp > threshold) AS n_extreme, max(sum_7) AS max_sum_7,
    max(continuous_rain_days) AS max_wet_streak, max(continuous_dry_days) AS max_dry_streak
FROM framed JOIN thresholds USING (station_id)
GROUP BY ALL
