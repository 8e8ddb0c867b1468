-- uses: forecast_features
-- Each stored tree model's output and probability for every scaled row, found by walking all trees level by level.
WITH RECURSIVE all_nodes AS (
    SELECT tree_id, family, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM saved_trees
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM forecast_features
), cells AS (
    SELECT
        row_id,
        unnest(['avg_goldstein', 'total_mentions', 'total_sources', 'total_articles', 'avg_tone',
            'event_count', 'volume_adi', 'momentum_rsi', 'trend_macd']) AS feature,
        unnest([avg_goldstein, total_mentions, total_sources, total_articles, avg_tone,
            event_count, volume_adi, momentum_rsi, trend_macd]) AS x
    FROM numbered
), walks AS (
    SELECT row_id, tree_id, 0 AS node FROM numbered, saved_trees
    UNION ALL
    SELECT row_id, tree_id, if(x <= threshold, left_child, right_child)
    FROM walks
    JOIN all_nodes USING (tree_id, node)
    JOIN cells USING (row_id, feature)
), outputs AS (
    SELECT family, row_id, if(family = 'boosted', sum(leaf_value), avg(leaf_value)) AS model_output
    FROM walks
    JOIN all_nodes USING (tree_id, node)
    GROUP BY family, row_id
)
SELECT
    family, country, symbol, bar_time, split, label, model_output,
    if(family = 'boosted', 1 / (1 + exp(-model_output)), model_output) AS probability,
    (probability > 0.5)::INTEGER AS prediction
FROM outputs
JOIN numbered USING (row_id)
