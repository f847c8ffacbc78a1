-- The date texts that the merge would drop.
WITH texts AS (
    SELECT 'station_reports' AS source_table, station_id, date_text AS raw_text FROM station_reports
    UNION ALL
    SELECT 'daily_summaries', station_id, time_text FROM daily_summaries
)
SELECT *, if(coalesce(trim(raw_text), '') = '', 'missing', 'malformed') AS reason, count(*) AS n_rows
FROM texts
WHERE CASE WHEN regexp_full_match(trim(raw_text), '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
    THEN try_cast(trim(raw_text) AS TIMESTAMP) END IS NULL
GROUP BY ALL
