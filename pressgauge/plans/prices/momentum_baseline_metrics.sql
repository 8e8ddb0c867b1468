-- uses: bar_returns, indicator_rsi
WITH scored AS (
    SELECT symbol, round(momentum_rsi, 4) AS score, (score > 50)::INTEGER AS prediction, next_target AS label
    FROM bar_returns
    JOIN indicator_rsi USING (symbol, bar_time)
    WHERE momentum_rsi IS NOT NULL AND next_target IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY symbol ORDER BY score)
        + (count(*) OVER (PARTITION BY symbol, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT
    symbol,
    count(*) AS row_count,
    sum(label)::BIGINT AS positives,
    avg((prediction = label)::INTEGER) AS accuracy,
    coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
    coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
FROM ranked
GROUP BY ALL
