-- uses: bar_returns
SELECT
    symbol,
    bar_time,
    bar_return,
    count(*) OVER history::INTEGER AS history_rows,
    quantile_cont(bar_return, 0.02) OVER history AS q02,
    quantile_cont(bar_return, 0.1) OVER history AS q10,
    quantile_cont(bar_return, 0.25) OVER history AS q25,
    quantile_cont(bar_return, 0.5) OVER history AS q50,
    quantile_cont(bar_return, 0.75) OVER history AS q75,
    quantile_cont(bar_return, 0.9) OVER history AS q90,
    quantile_cont(bar_return, 0.98) OVER history AS q98
FROM bar_returns
WHERE bar_return IS NOT NULL
WINDOW history AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING)
QUALIFY history_rows > 0
