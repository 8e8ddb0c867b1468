-- uses: hourly_measures, upsert_price_bars
WITH ranges AS (
    SELECT country, min(news_hour) AS first_hour, max(news_hour) AS last_hour FROM hourly_measures GROUP BY ALL
)
SELECT country, symbol, bar_time, open_price, high_price, low_price, close_price, volume
FROM market_pairs
JOIN ranges USING (country)
JOIN upsert_price_bars USING (symbol)
WHERE bar_time >= first_hour AND bar_time < last_hour + INTERVAL 1 HOUR
