-- uses: extract_country_news, judged_replies, compact_vector_store
WITH last_replies AS (
    SELECT *
    FROM judged_replies
    WHERE model_id = 'text-32'
    QUALIFY saved_at = max(saved_at) OVER (PARTITION BY globaleventid)
)
SELECT
    country,
    globaleventid,
    CASE
        WHEN kept.saved_at IS NOT NULL THEN 'ok'
        WHEN reply.saved_at IS NULL THEN 'missing'
        WHEN embedding IS NULL THEN 'skipped'
        WHEN len(embedding) > 0 AND all_zero THEN 'failed'
        ELSE 'malformed'
    END AS status,
    coalesce(kept.saved_at, reply.saved_at) AS saved_at,
    vector_moment
FROM (SELECT DISTINCT country, globaleventid FROM extract_country_news)
LEFT JOIN (SELECT * FROM compact_vector_store WHERE model_id = 'text-32') kept USING (globaleventid)
LEFT JOIN last_replies reply USING (globaleventid)
