-- uses: extract_country_news
-- The six measures of the extract per country and hour.
SELECT
    country,
    date_trunc('hour', added_time) AS news_hour,
    avg(goldsteinscale) AS avg_goldstein,
    coalesce(sum(nummentions), 0)::BIGINT AS total_mentions,
    coalesce(sum(numsources), 0)::BIGINT AS total_sources,
    coalesce(sum(numarticles), 0)::BIGINT AS total_articles,
    avg(avgtone) AS avg_tone,
    count(*) AS event_count
FROM extract_country_news
WHERE added_time IS NOT NULL
GROUP BY ALL
