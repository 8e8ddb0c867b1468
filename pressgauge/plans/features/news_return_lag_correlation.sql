-- uses: feature_values
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY country, symbol, feature ORDER BY bar_time) AS place
    FROM feature_values
    WHERE feature NOT IN ('volume_adi', 'momentum_rsi', 'trend_macd')
), observations AS (
    SELECT country, symbol, feature, lead_rows, x + 0 * later AS x, later + 0 * x AS y
    FROM (SELECT *, place + lead_rows AS later_place FROM numbered, range(7) leads(lead_rows))
    LEFT JOIN (SELECT country, symbol, feature, place AS later_place, bar_return AS later FROM numbered)
        USING (country, symbol, feature, later_place)
)
SELECT
    country, symbol, feature AS measure, lead_rows::INTEGER AS lead_rows,
    count(x) AS observations,
    CASE WHEN count(x) >= 3 AND stddev_pop(x) >= 1e-9 AND stddev_pop(y) >= 1e-9 THEN corr(x, y) END AS correlation
FROM observations
GROUP BY ALL
