-- uses: country_events
WITH calls(call_no, reused, data_time) AS (
    VALUES
        (1, false, TIMESTAMP '2024-03-20 00:00:00'),
        (2, false, TIMESTAMP '2024-03-20 00:00:00'),
        (3, false, TIMESTAMP '2024-03-25 00:00:01'),
        (4, true, TIMESTAMP '2024-03-20 00:00:00'),
        (5, false, TIMESTAMP '2024-04-01 00:00:01')
), limits AS (
    SELECT
        *,
        data_time - INTERVAL 2184 HOUR AS first_day,
        strftime(data_time - INTERVAL 2160 HOUR, '%Y%m%d%H%M%S')::BIGINT AS first_time
    FROM calls
), articles AS (
    SELECT l.*, country, sourceurl, added_time
    FROM limits l
    JOIN country_events ON ingested_at <= data_time AND ingested_at::DATE >= first_day AND dateadded >= first_time
    WHERE country IN (SELECT country FROM market_pairs)
    QUALIFY row_number() OVER (PARTITION BY call_no, country, sourceurl ORDER BY dateadded DESC, globaleventid DESC) = 1
)
SELECT call_no, country, reused, data_time, count(*) AS row_count, min(added_time) AS oldest_added
FROM articles
LEFT JOIN news_docs ON documentidentifier = sourceurl
    AND ingested_at <= data_time AND ingested_at::DATE >= first_day AND gkg_date >= first_time
GROUP BY ALL
