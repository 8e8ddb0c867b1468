-- Each saved reply once, with whether its components are all zero and whether it is usable.
SELECT DISTINCT ON (globaleventid, model_id, saved_at)
    *,
    len(list_filter(embedding, lambda x: x = 0)) = len(embedding) AS all_zero,
    coalesce(len(embedding) = dims AND len(list_filter(embedding, lambda x: isfinite(x))) = dims
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0, false) AS usable
FROM event_vectors
