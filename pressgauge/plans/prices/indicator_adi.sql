-- uses: upsert_price_bars
WITH flows AS (
    SELECT
        symbol,
        bar_time,
        coalesce(volume * ((close_price - low_price) - (high_price - close_price))
            / nullif(high_price - low_price, 0), 0) AS money_flow
    FROM upsert_price_bars
)
SELECT *, sum(money_flow) OVER (PARTITION BY symbol ORDER BY bar_time) AS volume_adi
FROM flows
