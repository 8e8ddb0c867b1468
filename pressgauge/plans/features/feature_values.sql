-- uses: market_hour_features
-- One row per labelled hour and feature.
SELECT
    country, symbol, bar_time, bar_return, target,
    unnest(['avg_goldstein', 'total_mentions', 'total_sources', 'total_articles', 'avg_tone',
        'event_count', 'volume_adi', 'momentum_rsi', 'trend_macd']) AS feature,
    unnest([avg_goldstein, total_mentions, total_sources, total_articles, avg_tone,
        event_count, volume_adi, momentum_rsi, trend_macd]) AS x
FROM market_hour_features
