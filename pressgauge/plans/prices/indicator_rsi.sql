-- uses: bar_returns
WITH moves AS (
    SELECT *, coalesce(known_close - lag(known_close) OVER (PARTITION BY symbol ORDER BY bar_time), 0) AS rise
    FROM bar_returns
    WHERE known_close IS NOT NULL
), averages AS (
    SELECT
        symbol,
        bar_time,
        list_reduce(list(greatest(rise, 0)) OVER so_far, lambda mean, x: mean + 1 / 14 * (x - mean)) AS avg_gain,
        list_reduce(list(greatest(-rise, 0)) OVER so_far, lambda mean, x: mean + 1 / 14 * (x - mean)) AS avg_loss
    FROM moves
    WINDOW so_far AS (PARTITION BY symbol ORDER BY bar_time)
)
SELECT symbol, bar_time, avg_gain, avg_loss,
    if(avg_loss = 0, 100, 100 - 100 / (1 + avg_gain / avg_loss)) AS momentum_rsi
FROM bar_returns
LEFT JOIN averages USING (symbol, bar_time)
