-- Runs of uncovered days between runs of covered days.
WITH days AS (
    SELECT *, day - row_number() OVER (PARTITION BY station_id ORDER BY day)::INT AS run
    FROM (SELECT DISTINCT station_id, obs_time::DATE AS day FROM observations)
),
runs AS (
    SELECT station_id, min(day) AS first_day, max(day) AS last_day FROM days GROUP BY station_id, run
)
SELECT station_id, last_day + 1 AS gap_start,
    lead(first_day) OVER (PARTITION BY station_id ORDER BY first_day) - 1 AS gap_end,
    (gap_end - last_day)::INT AS n_days,
    (last_day - first_day + 1)::INT AS days_covered_before
FROM runs
QUALIFY gap_end IS NOT NULL
