WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t\n\r.,:;]+'
    )) AS token
    FROM documents
), counts AS (
    SELECT doc_id, (('0x' || left(md5(token), 8))::BIGINT % 1536)::INTEGER AS slot, count(*) AS tokens
    FROM tokens
    GROUP BY ALL
)
SELECT doc_id, slot, tokens / sqrt(sum(tokens * tokens) OVER (PARTITION BY doc_id)) AS component
FROM counts
