-- uses: hourly_measures, event_summaries, summary_components
WITH sums AS (
    SELECT country, date_trunc('hour', added_time) AS news_hour, slot, sum(component) AS total
    FROM event_summaries
    JOIN summary_components USING (combined)
    GROUP BY ALL
)
SELECT
    country, news_hour, avg_goldstein, total_mentions, total_sources, total_articles, avg_tone, event_count,
    sqrt(sum((total / event_count) ** 2)) AS centroid_norm,
    sum((slot + 1) * total / event_count) AS centroid_moment
FROM hourly_measures
JOIN sums USING (country, news_hour)
GROUP BY ALL
