-- uses: event_summaries
-- The non-zero components of each distinct summary's hashed embedding.
WITH tokens AS (
    SELECT combined, unnest(regexp_extract_all(
        translate(combined, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t\n\r.,:;]+'
    )) AS token
    FROM (SELECT DISTINCT combined FROM event_summaries)
), counts AS (
    SELECT combined, (('0x' || left(md5(token), 8))::BIGINT % 1536)::INTEGER AS slot, count(*) AS tokens
    FROM tokens
    GROUP BY ALL
)
SELECT combined, slot, tokens / sqrt(sum(tokens * tokens) OVER (PARTITION BY combined)) AS component
FROM counts
