-- uses: feature_values
-- Every labelled hour of the pairs that have training rows, scaled by those rows, with the next row's outcome.
WITH ahead AS (
    SELECT *, lead(bar_time) OVER w AS next_time, lead(target) OVER w AS label, lead(bar_return) OVER w AS next_return
    FROM feature_values
    WINDOW w AS (PARTITION BY country, symbol, feature ORDER BY bar_time)
), training AS (
    SELECT *, coalesce(x, avg(x) OVER (PARTITION BY country, symbol, feature)) AS filled
    FROM ahead
    WHERE next_time < '2024-03-23'
), fitted AS (
    SELECT country, symbol, feature, avg(x) AS fill_mean, stddev_pop(filled) AS deviation FROM training GROUP BY ALL
), standardized AS (
    SELECT *, coalesce(if(deviation < 1e-9, 0, (x - fill_mean) / deviation), 0) AS scaled
    FROM ahead
    JOIN fitted USING (country, symbol, feature)
)
SELECT
    country, symbol, bar_time,
    CASE WHEN bar_time >= '2024-03-23' THEN 'test' WHEN next_time < '2024-03-23' THEN 'train' END AS split,
    max(scaled) FILTER (feature = 'avg_goldstein') AS avg_goldstein,
    max(scaled) FILTER (feature = 'total_mentions') AS total_mentions,
    max(scaled) FILTER (feature = 'total_sources') AS total_sources,
    max(scaled) FILTER (feature = 'total_articles') AS total_articles,
    max(scaled) FILTER (feature = 'avg_tone') AS avg_tone,
    max(scaled) FILTER (feature = 'event_count') AS event_count,
    max(scaled) FILTER (feature = 'volume_adi') AS volume_adi,
    max(scaled) FILTER (feature = 'momentum_rsi') AS momentum_rsi,
    max(scaled) FILTER (feature = 'trend_macd') AS trend_macd,
    label,
    next_return
FROM standardized
GROUP BY country, symbol, bar_time, next_time, label, next_return
