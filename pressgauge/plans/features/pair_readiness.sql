-- uses: hourly_measures, load_bars_for_news, matched_hours, label_market_hours
WITH news AS (
    SELECT country, count(*) AS hours_found, min(news_hour) AS first_hour, max(news_hour) AS last_hour
    FROM hourly_measures
    GROUP BY ALL
), bars AS (
    SELECT country, symbol, count(*) AS loaded, min(bar_time) AS first_bar, max(bar_time) AS last_bar
    FROM load_bars_for_news
    GROUP BY ALL
)
SELECT
    country, symbol, coalesce(hours_found, 0) AS news_hours, first_hour, last_hour,
    coalesce(loaded, 0) AS bar_count, first_bar, last_bar,
    coalesce(joined, 0) AS joined_rows,
    coalesce(samples, 0) AS sample_rows,
    CASE
        WHEN hours_found IS NULL THEN 'no_news'
        WHEN loaded IS NULL THEN 'no_bars'
        WHEN joined IS NULL THEN 'no_shared_hour'
        WHEN samples >= 2 THEN 'ready'
        ELSE 'too_few'
    END AS status
FROM market_pairs
LEFT JOIN news USING (country)
LEFT JOIN bars USING (country, symbol)
LEFT JOIN (SELECT country, symbol, count(*) AS joined FROM matched_hours GROUP BY ALL) USING (country, symbol)
LEFT JOIN (SELECT country, symbol, count(*) AS samples FROM label_market_hours GROUP BY ALL) USING (country, symbol)
