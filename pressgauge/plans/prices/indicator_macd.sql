-- uses: bar_returns
WITH averages AS (
    SELECT
        symbol,
        bar_time,
        list_reduce(list(known_close) OVER so_far, lambda mean, x: mean + 2 / 13 * (x - mean)) AS ema_fast,
        list_reduce(list(known_close) OVER so_far, lambda mean, x: mean + 2 / 27 * (x - mean)) AS ema_slow
    FROM bar_returns
    WHERE known_close IS NOT NULL
    WINDOW so_far AS (PARTITION BY symbol ORDER BY bar_time)
)
SELECT symbol, bar_time, ema_fast, ema_slow, ema_fast - ema_slow AS trend_macd
FROM bar_returns
LEFT JOIN averages USING (symbol, bar_time)
