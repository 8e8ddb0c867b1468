-- uses: annotation_summaries
-- The non-zero components of the hashed embedding of each annotation's summary.
WITH tokens AS (
    SELECT gkgrecordid, unnest(regexp_extract_all(
        translate(combined, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t\n\r.,:;]+'
    )) AS token
    FROM annotation_summaries
), counts AS (
    SELECT gkgrecordid, (('0x' || left(md5(token), 8))::BIGINT % 1536)::INTEGER AS slot, count(*) AS tokens
    FROM tokens
    GROUP BY ALL
)
SELECT gkgrecordid, slot, tokens / sqrt(sum(tokens * tokens) OVER (PARTITION BY gkgrecordid)) AS component
FROM counts
