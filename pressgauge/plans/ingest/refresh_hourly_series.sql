-- uses: country_events, extract_country_news, hourly_measures
WITH old_articles AS (
    SELECT *
    FROM country_events
    WHERE dateadded >= 20240106000000 AND ingested_at >= '2024-01-05' AND ingested_at < '2024-04-05'
        AND country IN (SELECT country FROM market_pairs)
    QUALIFY row_number() OVER (PARTITION BY country, sourceurl ORDER BY dateadded DESC, globaleventid DESC) = 1
), old_docs AS (
    SELECT *
    FROM news_docs
    WHERE gkg_date >= 20240106000000 AND ingested_at >= '2024-01-05' AND ingested_at < '2024-04-05'
), old_hours AS (
    SELECT country, date_trunc('hour', added_time) AS news_hour, count(*) AS old_event_count,
        list_sort(list((globaleventid, gkgrecordid)::VARCHAR)) AS old_members
    FROM old_articles
    LEFT JOIN old_docs ON documentidentifier = sourceurl
    WHERE added_time IS NOT NULL
    GROUP BY ALL
), new_hours AS (
    SELECT country, date_trunc('hour', added_time) AS news_hour,
        list_sort(list((globaleventid, gkgrecordid)::VARCHAR)) AS new_members
    FROM extract_country_news
    GROUP BY ALL
)
SELECT
    country,
    news_hour,
    CASE
        WHEN old_members IS NULL THEN 'insert'
        WHEN new_members IS NULL THEN 'delete'
        WHEN old_members <> new_members THEN 'update'
        ELSE 'keep'
    END AS change,
    old_event_count, avg_goldstein, total_mentions, total_sources, total_articles, avg_tone, event_count
FROM hourly_measures
JOIN new_hours USING (country, news_hour)
FULL JOIN old_hours USING (country, news_hour)
