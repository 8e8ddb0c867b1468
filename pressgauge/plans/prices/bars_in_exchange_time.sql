-- uses: upsert_price_bars
WITH local_bars AS (
    SELECT *, timezone(zones.name, timezone('UTC', bar_time)) AS local_time
    FROM upsert_price_bars
    JOIN pg_timezone_names() zones ON zones.name = exchange_zone
)
SELECT
    symbol, bar_time, local_time, date_diff('minute', bar_time, local_time)::INTEGER AS utc_offset_minutes,
    open_price, high_price, low_price, close_price, volume
FROM local_bars
WHERE local_time >= '2024-01-11' AND local_time < '2024-04-10'
