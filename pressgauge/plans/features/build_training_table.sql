-- uses: feature_values, fit_feature_scaler
WITH standardized AS (
    SELECT *, if(deviation < 1e-9, 0, (coalesce(x, fill_mean) - fill_mean) / deviation) AS scaled
    FROM feature_values
    JOIN fit_feature_scaler USING (country, symbol, feature)
)
SELECT
    country, symbol, bar_time,
    max(scaled) FILTER (feature = 'avg_goldstein') AS avg_goldstein,
    max(scaled) FILTER (feature = 'total_mentions') AS total_mentions,
    max(scaled) FILTER (feature = 'total_sources') AS total_sources,
    max(scaled) FILTER (feature = 'total_articles') AS total_articles,
    max(scaled) FILTER (feature = 'avg_tone') AS avg_tone,
    max(scaled) FILTER (feature = 'event_count') AS event_count,
    max(scaled) FILTER (feature = 'volume_adi') AS volume_adi,
    max(scaled) FILTER (feature = 'momentum_rsi') AS momentum_rsi,
    max(scaled) FILTER (feature = 'trend_macd') AS trend_macd,
    (isodow(bar_time) - 1)::INTEGER AS day_of_week,
    month(bar_time)::INTEGER AS "month",
    hour(bar_time)::INTEGER AS "hour",
    0 AS "minute",
    bar_return,
    target
FROM standardized
GROUP BY country, symbol, bar_time, bar_return, target
