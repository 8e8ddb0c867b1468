-- uses: extract_country_news
WITH intervals AS (
    SELECT *, lag(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time) AS previous_bar_time
    FROM (SELECT DISTINCT symbol, bar_time FROM price_bars)
)
SELECT
    p.country, symbol, bar_time, previous_bar_time,
    count(globaleventid) AS event_count,
    coalesce(sum(nummentions), 0)::BIGINT AS total_mentions,
    avg(avgtone) AS avg_tone,
    avg(goldsteinscale) AS avg_goldstein
FROM market_pairs p
JOIN intervals USING (symbol)
LEFT JOIN extract_country_news e
    ON e.country = p.country AND added_time < bar_time AND added_time >= coalesce(previous_bar_time, '-infinity')
WHERE bar_time >= '2024-01-11'
GROUP BY ALL
