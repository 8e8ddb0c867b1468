-- uses: country_events, extract_country_news
WITH found AS (
    SELECT
        country,
        count(globaleventid) AS matched_events,
        count(*) FILTER (actor1geo_countrycode = country) AS as_actor1,
        count(*) FILTER (actor2geo_countrycode = country) AS as_actor2,
        count(*) FILTER (actiongeo_countrycode = country) AS as_action
    FROM (SELECT DISTINCT country FROM market_pairs)
    LEFT JOIN (SELECT * FROM country_events WHERE dateadded >= 20240111000000 AND ingested_at >= '2024-01-10')
        USING (country)
    GROUP BY country
), kept AS (
    SELECT country, globaleventid, count(gkgrecordid) AS annotations, count(*) AS copies
    FROM extract_country_news
    GROUP BY ALL
)
SELECT
    country, matched_events, as_actor1, as_actor2, as_action,
    count(globaleventid) AS kept_events,
    count(*) FILTER (annotations = 0) AS without_document,
    count(*) FILTER (annotations > 1) AS with_several,
    coalesce(sum(copies), 0)::BIGINT AS extract_rows
FROM found
LEFT JOIN kept USING (country)
GROUP BY ALL
