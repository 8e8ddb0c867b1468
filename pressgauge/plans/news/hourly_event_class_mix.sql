-- uses: country_events
SELECT
    country,
    date_trunc('hour', added_time) AS news_hour,
    count(*) FILTER (quadclass = 1) AS verbal_cooperation,
    count(*) FILTER (quadclass = 2) AS material_cooperation,
    count(*) FILTER (quadclass = 3) AS verbal_conflict,
    count(*) FILTER (quadclass = 4) AS material_conflict,
    count(*) FILTER (quadclass IS NULL OR quadclass NOT BETWEEN 1 AND 4) AS unknown_class,
    avg((quadclass > 2)::INTEGER) FILTER (quadclass BETWEEN 1 AND 4) AS conflict_share
FROM country_events
WHERE country <> '' AND added_time IS NOT NULL
GROUP BY ALL
