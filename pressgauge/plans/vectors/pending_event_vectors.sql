-- uses: judged_replies
SELECT
    model_id,
    globaleventid,
    count(saved_at) AS earlier_tries,
    (row_number() OVER (PARTITION BY model_id ORDER BY globaleventid) - 1) // 500 AS batch_no
FROM (SELECT * FROM (SELECT DISTINCT globaleventid FROM news_events), (SELECT DISTINCT model_id FROM event_vectors))
LEFT JOIN judged_replies USING (globaleventid, model_id)
GROUP BY model_id, globaleventid
HAVING count(*) FILTER (usable) = 0
