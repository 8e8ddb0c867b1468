-- uses: score_saved_trees
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY family, country, symbol ORDER BY round(probability, 6))
        + (count(*) OVER (PARTITION BY family, country, symbol, round(probability, 6)) - 1) / 2 AS mid_rank
    FROM score_saved_trees
    WHERE split = 'test'
)
SELECT
    family, country, symbol,
    count(*) FILTER (prediction = 1 AND label = 1) AS true_pos,
    count(*) FILTER (prediction = 1 AND label = 0) AS false_pos,
    count(*) FILTER (prediction = 0 AND label = 1) AS false_neg,
    count(*) FILTER (prediction = 0 AND label = 0) AS true_neg,
    avg((prediction = label)::INTEGER) AS accuracy,
    coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
    coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
FROM ranked
GROUP BY ALL
