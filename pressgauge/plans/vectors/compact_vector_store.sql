-- uses: judged_replies
SELECT
    globaleventid, model_id, dims, saved_at,
    list_sum(list_transform(embedding, lambda x, place: place * x::DOUBLE)) AS vector_moment,
    count(*) OVER (PARTITION BY globaleventid, model_id) AS replies
FROM judged_replies
WHERE globaleventid IN (SELECT globaleventid FROM news_events)
QUALIFY saved_at = max(saved_at) FILTER (usable) OVER (PARTITION BY globaleventid, model_id)
