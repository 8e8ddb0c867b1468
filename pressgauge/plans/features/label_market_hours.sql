-- uses: matched_hours
WITH closes AS (
    SELECT *, last_value(close_price IGNORE NULLS) OVER (PARTITION BY country, symbol ORDER BY bar_time) AS known_close
    FROM matched_hours
), changes AS (
    SELECT *, known_close / nullif(lag(known_close) OVER w, 0) - 1 AS bar_return
    FROM closes
    WINDOW w AS (PARTITION BY country, symbol ORDER BY bar_time)
)
SELECT *, (bar_return > 0)::INTEGER AS target
FROM changes
WHERE bar_return IS NOT NULL
