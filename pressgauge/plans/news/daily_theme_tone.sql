-- uses: extract_country_news, entity_records
WITH dated AS (
    SELECT *, added_time::DATE AS news_date FROM extract_country_news WHERE added_time IS NOT NULL
), days AS (
    SELECT country, news_date, count(DISTINCT globaleventid) AS day_events FROM dated GROUP BY ALL
), themed AS (
    SELECT DISTINCT country, news_date, name AS theme, globaleventid, nummentions, avgtone, goldsteinscale
    FROM dated
    JOIN entity_records USING (gkgrecordid)
    WHERE kind = 'theme' AND name <> ''
)
SELECT
    country, news_date, theme,
    count(*) AS event_count,
    count(*) / max(day_events) AS event_share,
    coalesce(sum(nummentions), 0)::BIGINT AS total_mentions,
    avg(avgtone) AS avg_tone,
    avg(goldsteinscale) AS avg_goldstein
FROM themed
JOIN days USING (country, news_date)
GROUP BY ALL
