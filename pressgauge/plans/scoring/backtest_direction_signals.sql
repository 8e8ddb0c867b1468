-- uses: score_saved_trees, build_forecast_table
WITH equities AS (
    SELECT family, country, symbol, bar_time, prediction,
        lag(prediction, 1, 0) OVER in_time AS previous,
        product(1 + prediction * next_return) OVER in_time AS strategy,
        product(1 + next_return) OVER in_time AS holding
    FROM score_saved_trees AS scores JOIN build_forecast_table USING (country, symbol, bar_time)
    WHERE scores.split = 'test'
    WINDOW in_time AS (PARTITION BY family, country, symbol ORDER BY bar_time)
), falls AS (
    SELECT *,
        1 - strategy / greatest(1, max(strategy) OVER in_time) AS strategy_fall,
        1 - holding / greatest(1, max(holding) OVER in_time) AS holding_fall
    FROM equities
    WINDOW in_time AS (PARTITION BY family, country, symbol ORDER BY bar_time)
)
SELECT family, country, symbol,
    count(*) AS row_count,
    count(*) FILTER (prediction = 1) AS held_rows,
    count(*) FILTER (prediction > previous) AS entries,
    arg_max(strategy, bar_time) - 1 AS strategy_return,
    max(strategy_fall) AS strategy_drawdown,
    arg_max(holding, bar_time) - 1 AS hold_return,
    max(holding_fall) AS hold_drawdown
FROM falls
GROUP BY ALL
