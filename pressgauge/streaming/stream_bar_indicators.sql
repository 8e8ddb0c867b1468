-- uses: bar_returns, indicator_adi, indicator_rsi, indicator_macd
SELECT symbol, bar_time, bar_return, volume_adi, momentum_rsi, trend_macd
FROM bar_returns
JOIN indicator_adi USING (symbol, bar_time)
JOIN indicator_rsi USING (symbol, bar_time)
JOIN indicator_macd USING (symbol, bar_time)
