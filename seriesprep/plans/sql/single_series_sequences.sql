-- Labelled sequences of the scaled events as one series.
WITH timed AS MATERIALIZED (
    SELECT event_id, ts, if(isnan(value), NULL, value) AS value, row_number() OVER () AS copy_no
    FROM events WHERE ts IS NOT NULL
),
scaled AS (
    SELECT *,
        coalesce((value - min(value) OVER ()) / nullif(max(value) OVER () - min(value) OVER (), 0), 0) AS x
    FROM timed WHERE value IS NOT NULL
)
SELECT event_id AS label_event_id, lag(ts, 14) OVER series AS start_time,
    lag(ts) OVER series AS end_time, ts AS label_time,
    list(x) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS sequence, x AS label
FROM scaled
WINDOW series AS (ORDER BY ts, event_id NULLS FIRST, value NULLS FIRST, copy_no)
QUALIFY start_time IS NOT NULL
