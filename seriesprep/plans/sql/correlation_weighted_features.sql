-- Key features weighted by their correlation with rainfall, and their products.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(t), NULL, t) AS t, if(isnan(u), NULL, u) AS u,
        if(isnan(p), NULL, p) AS p, if(isnan(ff10), NULL, ff10) AS ff10,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
cells AS (
    SELECT * FROM archive UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (t, u, p, ff10)
    )
),
strengths AS (
    SELECT station_id, column_name, abs(corr(x, prcp)) AS weight
    FROM cells
    WHERE x IS NOT NULL AND prcp IS NOT NULL
    GROUP BY ALL
    HAVING min(x) < max(x) AND min(prcp) < max(prcp)
),
weights AS (
    PIVOT strengths ON column_name IN ('t', 'u', 'p', 'ff10') USING first(weight) GROUP BY station_id
)
SELECT obs_id, station_id, obs_time,
    a.t * coalesce(w.t, 0) AS t_weighted,
    a.u * coalesce(w.u, 0) AS u_weighted,
    a.p * coalesce(w.p, 0) AS p_weighted,
    a.ff10 * coalesce(w.ff10, 0) AS ff10_weighted,
    a.t * a.u AS temp_humidity_comb, a.p * a.ff10 AS pressure_wind_comb
FROM archive a LEFT JOIN weights w USING (station_id)
