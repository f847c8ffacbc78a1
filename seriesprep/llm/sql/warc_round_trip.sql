WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), roles AS (
    SELECT
        *,
        strlen(payload) >= 1000 AND row_number() OVER equal > 1 AS is_revisit,
        first(page_id) OVER equal AS response_id
    FROM payloads
    WINDOW equal AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN response_id END AS refers_to
FROM roles
