-- uses: upsert_price_bars
WITH closes AS (
    SELECT symbol, bar_time, row_number() OVER w AS bar_no, last_value(close_price IGNORE NULLS) OVER w AS known_close
    FROM upsert_price_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
), changes AS (
    SELECT *, known_close / nullif(lag(known_close) OVER (PARTITION BY symbol ORDER BY bar_time), 0) - 1 AS bar_return
    FROM closes
)
SELECT
    *,
    (bar_return > 0)::INTEGER AS target,
    lead((bar_return > 0)::INTEGER) OVER (PARTITION BY symbol ORDER BY bar_time) AS next_target
FROM changes
