-- uses: trailing_return_quantiles
WITH misses AS (
    SELECT
        symbol,
        unnest([2, 10, 25, 50, 75, 90, 98]) AS level_percent,
        bar_return - unnest([q02, q10, q25, q50, q75, q90, q98]) AS miss
    FROM trailing_return_quantiles
)
SELECT
    symbol,
    level_percent,
    count(*) AS row_count,
    avg(greatest(level_percent / 100 * miss, (level_percent / 100 - 1) * miss)) AS pinball_loss,
    avg((miss <= 1e-12)::INTEGER) AS coverage
FROM misses
GROUP BY ALL
