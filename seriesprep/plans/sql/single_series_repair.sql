-- Outliers of the events as one series, and their repairs.
WITH timed AS MATERIALIZED (
    SELECT event_id, ts, if(isnan(value), NULL, value) AS value, row_number() OVER () AS copy_no
    FROM events WHERE ts IS NOT NULL
),
described AS (
    SELECT *, (SELECT quantile_cont(value, [0.25, 0.75]) FROM timed) AS q FROM timed
)
SELECT event_id, ts, value,
    (value < round(q[1] - 1.5 * (q[2] - q[1]), 9) OR value > round(q[2] + 1.5 * (q[2] - q[1]), 9))
        IS TRUE AS is_outlier,
    if(is_outlier, median(value) OVER (series ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING), value)
        AS repaired_value
FROM described
WINDOW series AS (ORDER BY ts, event_id NULLS FIRST, value NULLS FIRST, copy_no)
