-- uses: score_saved_trees
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY family, split ORDER BY round(probability, 6))
        + (count(*) OVER (PARTITION BY family, split, round(probability, 6)) - 1) / 2 AS mid_rank
    FROM score_saved_trees
)
SELECT
    family,
    split,
    sum(label)::BIGINT AS positives,
    sum(1 - label)::BIGINT AS negatives,
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
FROM ranked
GROUP BY ALL
