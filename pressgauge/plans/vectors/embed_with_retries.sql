-- uses: embed_texts
WITH fates AS (
    SELECT doc_id, nullif(strlen(text), 0) % 20 AS fate FROM documents
), calls AS (
    SELECT
        doc_id,
        CASE
            WHEN fate IS NULL THEN 'empty'
            WHEN fate IN (5, 6) THEN 'rate_limited'
            WHEN fate IN (7, 8) THEN 'failed'
            ELSE 'ok'
        END AS status,
        CASE WHEN fate IS NULL THEN 0 WHEN fate <= 6 THEN least(fate + 1, 5) WHEN fate = 8 THEN 2 ELSE 1 END AS attempts
    FROM fates
)
SELECT
    doc_id,
    status,
    attempts::INTEGER AS attempts,
    (2 ** greatest(attempts - 1, 0) - 1)::INTEGER AS wait_seconds,
    CASE status WHEN 'ok' THEN coalesce(moment, 0) WHEN 'failed' THEN 0 END AS vector_moment
FROM calls
LEFT JOIN (SELECT doc_id, sum((slot + 1) * component) AS moment FROM embed_texts GROUP BY ALL) USING (doc_id)
