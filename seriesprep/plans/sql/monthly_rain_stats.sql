-- Each station's rain climate by month of the year.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
)
SELECT station_id, month(obs_time)::INT AS month, count(*) AS n_rows, count(prcp) AS n_values,
    avg(prcp) AS monthly_rain_mean, stddev_samp(prcp) AS monthly_rain_std,
    count(*) FILTER (prcp > 0) AS monthly_rain_days
FROM archive
GROUP BY ALL
