-- uses: parsed_events
-- Each distinct event once for every distinct code among its three countries.
SELECT unnest(list_distinct([actor1geo_countrycode, actor2geo_countrycode, actiongeo_countrycode])) AS country, *
FROM (SELECT DISTINCT ON (globaleventid) * FROM parsed_events)
