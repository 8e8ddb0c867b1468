-- uses: label_market_hours
WITH moves AS (
    SELECT
        *,
        coalesce(known_close - lag(known_close) OVER (PARTITION BY country, symbol ORDER BY bar_time), 0) AS rise,
        coalesce(volume * ((close_price - low_price) - (high_price - close_price))
            / nullif(high_price - low_price, 0), 0) AS money_flow
    FROM label_market_hours
), averages AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY country, symbol) > 1 AS enough,
        sum(money_flow) OVER so_far AS adi,
        list_reduce(list(greatest(rise, 0)) OVER so_far, lambda mean, x: mean + 1 / 14 * (x - mean)) AS gain,
        list_reduce(list(greatest(-rise, 0)) OVER so_far, lambda mean, x: mean + 1 / 14 * (x - mean)) AS loss,
        list_reduce(list(known_close) OVER so_far, lambda mean, x: mean + 2 / 13 * (x - mean)) AS fast,
        list_reduce(list(known_close) OVER so_far, lambda mean, x: mean + 2 / 27 * (x - mean)) AS slow
    FROM moves
    WINDOW so_far AS (PARTITION BY country, symbol ORDER BY bar_time)
)
SELECT
    country, symbol, bar_time, avg_goldstein, total_mentions, total_sources, total_articles, avg_tone, event_count,
    CASE WHEN enough THEN adi END AS volume_adi,
    CASE WHEN enough THEN if(loss = 0, 100, 100 - 100 / (1 + gain / loss)) END AS momentum_rsi,
    CASE WHEN enough THEN fast - slow END AS trend_macd,
    bar_return,
    target
FROM averages
