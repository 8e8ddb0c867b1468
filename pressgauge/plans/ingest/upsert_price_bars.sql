SELECT
    symbol,
    bar_time,
    CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
    CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
    CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
    CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
    volume,
    exchange_zone,
    fetched_at,
    min(fetched_at) OVER (PARTITION BY symbol, bar_time) AS first_fetched_at
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
