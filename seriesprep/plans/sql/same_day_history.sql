-- Rainfall against the same calendar day in recent years.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
)
SELECT obs_id, station_id, obs_time,
    avg(prcp) OVER (same_day ROWS 2 PRECEDING) AS prcp_historical_mean_3,
    prcp - prcp_historical_mean_3 AS prcp_historical_diff_3,
    avg(prcp) OVER (same_day ROWS 6 PRECEDING) AS prcp_historical_mean_7,
    prcp - prcp_historical_mean_7 AS prcp_historical_diff_7,
    avg(prcp) OVER (same_day ROWS 13 PRECEDING) AS prcp_historical_mean_14,
    prcp - prcp_historical_mean_14 AS prcp_historical_diff_14
FROM archive
WINDOW same_day AS (
    PARTITION BY station_id, month(obs_time), dayofyear(obs_time) ORDER BY obs_time, obs_id
)
