-- uses: feed_rows
WITH delays AS (
    SELECT DISTINCT *, floor((epoch_us(ingested_at) - epoch_us(news_time)) / 1e6)::BIGINT AS delay
    FROM feed_rows
    WHERE news_time IS NOT NULL
)
SELECT
    source,
    news_time::DATE AS news_date,
    count(*) AS row_count,
    count(*) FILTER (delay < -86400) AS far_ahead,
    count(*) FILTER (delay BETWEEN -86400 AND -1) AS ahead,
    count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
    count(*) FILTER (delay BETWEEN 3601 AND 86400) AS within_day,
    count(*) FILTER (delay > 86400) AS later,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
