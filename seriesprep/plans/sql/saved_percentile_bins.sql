-- The monthly percentile bin of each live reading.
WITH archive AS (
    SELECT obs_id, station_id, obs_time,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM observations
),
messages AS (
    SELECT DISTINCT message_id, station_id, obs_time,
        if(isnan(prcp), NULL, prcp) AS prcp
    FROM live_readings
    WHERE station_id IS NOT NULL AND obs_time IS NOT NULL
),
percentiles AS (
    SELECT station_id, month, list_distinct([round(edge, 9) FOR edge IN q]) AS edges
    FROM (
        SELECT station_id, month(obs_time) AS month,
            quantile_cont(prcp, [k / 100 FOR k IN range(101)]) AS q
        FROM archive GROUP BY ALL
    )
)
SELECT m.*, coalesce(len(edges), 0)::INT AS n_edges,
    if(prcp IS NOT NULL AND n_edges > 1,
        least(greatest(len([1 FOR edge IN edges IF edge < prcp]) - 1, 0), n_edges - 2),
        NULL)::INT AS rainfall_percentile,
    (prcp < list_min(edges) OR prcp > list_max(edges)) IS TRUE AS out_of_range
FROM messages m
LEFT JOIN percentiles e ON e.station_id = m.station_id AND e.month = month(m.obs_time)
