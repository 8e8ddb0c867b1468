-- uses: country_events, parsed_docs
WITH articles AS (
    SELECT *
    FROM country_events
    WHERE dateadded >= 20240111000000 AND ingested_at >= '2024-01-10' AND country IN (SELECT country FROM market_pairs)
    QUALIFY row_number() OVER (PARTITION BY country, sourceurl ORDER BY dateadded DESC, globaleventid DESC) = 1
)
SELECT
    country, globaleventid, added_time, event_date, actor1name, actor2name, isrootevent, eventcode, eventbasecode,
    eventrootcode, quadclass, goldsteinscale, nummentions, numsources, numarticles, avgtone, actor1geo_countrycode,
    actor2geo_countrycode, actiongeo_countrycode, sourceurl, gkgrecordid, doc_time, sourcecommonname, v2themes,
    v2locations, v2persons, v2organizations, v2tone, gcam, allnames, amounts, translationinfo, extras
FROM articles
LEFT JOIN (SELECT * FROM parsed_docs WHERE gkg_date >= 20240111000000 AND ingested_at >= '2024-01-10')
    ON documentidentifier = sourceurl
