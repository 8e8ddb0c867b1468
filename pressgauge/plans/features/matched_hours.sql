-- uses: hourly_measures, upsert_price_bars
-- Each pair's bars in hours with news.
SELECT
    country, symbol, bar_time, news_hour,
    avg_goldstein, total_mentions, total_sources, total_articles, avg_tone, event_count,
    open_price, high_price, low_price, close_price, volume
FROM (SELECT *, date_trunc('hour', bar_time) AS news_hour FROM upsert_price_bars)
JOIN market_pairs USING (symbol)
JOIN hourly_measures USING (country, news_hour)
