-- uses: feature_values
SELECT
    country, symbol, feature,
    count(*) AS row_count,
    count(*) - count(x) AS null_count,
    count(x) > 0 AS usable,
    avg(x) AS fill_mean,
    stddev_pop(filled) AS deviation
FROM (SELECT *, coalesce(x, avg(x) OVER (PARTITION BY country, symbol, feature)) AS filled FROM feature_values)
GROUP BY ALL
