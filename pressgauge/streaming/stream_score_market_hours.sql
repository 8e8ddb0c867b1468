-- uses: tree_outputs
SELECT country, symbol, bar_time, probability, prediction
FROM tree_outputs
WHERE family = 'boosted' AND bar_time >= '2024-03-23'
