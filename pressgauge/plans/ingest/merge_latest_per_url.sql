-- uses: country_events
WITH ranked AS (
    SELECT *, date_trunc('month', ingested_at) AS load_month,
        row_number() OVER (PARTITION BY country, sourceurl ORDER BY dateadded DESC, globaleventid DESC) AS age
    FROM country_events
    WHERE country IN (SELECT country FROM market_pairs)
), written AS (
    SELECT * FROM ranked QUALIFY age = min(age) OVER (PARTITION BY country, sourceurl ORDER BY load_month)
)
SELECT country, globaleventid, sourceurl, dateadded, ingested_at,
    count(*) OVER (PARTITION BY country, sourceurl)::INTEGER AS times_written
FROM written
QUALIFY age = 1 AND dateadded >= 20240111000000
