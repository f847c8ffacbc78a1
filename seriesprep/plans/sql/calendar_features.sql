-- Calendar parts, their cyclic encodings and the season.
SELECT obs_id, station_id, obs_time,
    month(obs_time)::INT AS month, dayofyear(obs_time)::INT AS day_of_year,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    sin(2 * pi() * day_of_year / 365) AS day_sin, cos(2 * pi() * day_of_year / 365) AS day_cos,
    ['冬季', '春季', '夏季', '秋季'][quarter(obs_time)] AS season
FROM observations
