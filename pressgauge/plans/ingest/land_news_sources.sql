-- uses: feed_rows
SELECT
    source,
    ingested_at::DATE AS ingest_date,
    count(news_time) AS landed_rows,
    count(*) - count(news_time) AS rejected_rows,
    count(DISTINCT row_id) FILTER (news_time IS NOT NULL) AS landed_ids,
    min(news_time) AS first_time,
    max(news_time) AS last_time
FROM feed_rows
GROUP BY ALL
