-- uses: extract_country_news, entity_records
WITH counts AS (
    SELECT country, date_trunc('week', added_time)::DATE AS week_start, kind, name,
        count(DISTINCT globaleventid) AS event_count
    FROM extract_country_news
    JOIN entity_records USING (gkgrecordid)
    WHERE added_time IS NOT NULL AND kind <> 'place' AND name <> ''
    GROUP BY ALL
)
SELECT
    country, week_start, kind,
    row_number() OVER (PARTITION BY country, week_start, kind ORDER BY event_count DESC, name)::INTEGER AS entity_rank,
    name, event_count
FROM counts
QUALIFY entity_rank <= 10
