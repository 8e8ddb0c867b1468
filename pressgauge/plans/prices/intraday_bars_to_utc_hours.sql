WITH bars AS (
    SELECT DISTINCT
        symbol,
        local_time,
        zones.name AS zone_name,
        CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
        CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
        CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
        CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
        volume
    FROM intraday_bars
    JOIN pg_timezone_names() zones ON zones.name = exchange_zone
), readings AS (
    -- The same wall-clock time under the offset of a day earlier is the earlier reading of a repeated time.
    SELECT
        *,
        timezone('UTC', timezone(zone_name, local_time)) AS plain,
        timezone('UTC', timezone(zone_name, local_time - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS earlier
    FROM bars
), timed AS (
    SELECT *, if(timezone(zone_name, timezone('UTC', earlier)) = local_time, earlier, plain) AS utc_time FROM readings
)
SELECT
    symbol,
    date_trunc('hour', utc_time) AS utc_hour,
    first(open_price ORDER BY utc_time, open_price) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    first(close_price ORDER BY utc_time DESC, close_price) FILTER (close_price IS NOT NULL) AS close_price,
    coalesce(sum(volume), 0)::BIGINT AS volume,
    count(*) AS bar_count
FROM timed
GROUP BY symbol, utc_hour
