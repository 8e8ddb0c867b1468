WITH bars AS (
    SELECT DISTINCT symbol, bar_time, [isodow(bar_time) - 1, month(bar_time), hour(bar_time)]::INTEGER[] AS fields
    FROM price_bars
), observed AS (
    SELECT DISTINCT symbol, generate_subscripts(fields, 1) AS field, unnest(fields) AS seen FROM bars
)
SELECT
    symbol, bar_time, fields[1] AS day_of_week, fields[2] AS "month", fields[3] AS "hour",
    string_agg(['day_of_week_', 'month_', 'hour_'][field] || seen, ',' ORDER BY field, seen) AS categories,
    string_agg(if(fields[field] = seen, '1', '0'), '' ORDER BY field, seen) AS flags
FROM bars
JOIN observed USING (symbol)
GROUP BY symbol, bar_time, fields
