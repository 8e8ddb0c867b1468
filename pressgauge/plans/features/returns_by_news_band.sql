-- uses: label_market_hours
WITH outcomes AS (
    SELECT country, symbol, round(avg_tone, 9) AS tone, round(avg_goldstein, 9) AS impact,
        lead(bar_return) OVER (PARTITION BY country, symbol ORDER BY bar_time) AS outcome
    FROM label_market_hours
)
SELECT
    country,
    CASE
        WHEN tone IS NULL THEN 'an unknown tone'
        WHEN tone > 5 THEN 'a very positive tone'
        WHEN tone > 0 THEN 'a somewhat positive tone'
        WHEN tone = 0 THEN 'a neutral tone'
        WHEN tone > -5 THEN 'a somewhat negative tone'
        ELSE 'a very negative tone'
    END AS tone_band,
    CASE
        WHEN impact IS NULL THEN 'an event with unknown impact'
        WHEN impact > 7 THEN 'a highly cooperative event'
        WHEN impact > 3 THEN 'a moderately cooperative event'
        WHEN impact > -3 THEN 'a neutral to slightly impactful event'
        WHEN impact > -7 THEN 'a moderately conflictual event'
        ELSE 'a highly conflictual event'
    END AS impact_band,
    count(*) AS row_count,
    count(DISTINCT symbol) AS symbol_count,
    avg(outcome) AS mean_return,
    stddev_pop(outcome) AS return_deviation,
    avg((outcome > 0)::INTEGER) AS up_share
FROM outcomes
WHERE outcome IS NOT NULL
GROUP BY ALL
