-- The period that each station covers, and how completely.
SELECT station_id, min(obs_time) AS first_time, max(obs_time) AS last_time, count(*) AS n_rows,
    count(DISTINCT obs_time::DATE) AS n_days,
    last_time::DATE - first_time::DATE + 1 - n_days AS n_missing_days,
    n_rows - count(DISTINCT obs_time) AS n_repeated
FROM observations
GROUP BY station_id
