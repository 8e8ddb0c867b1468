-- Every event row with its times parsed and its non-finite measures as null.
SELECT
    * REPLACE (
        CASE WHEN isfinite(goldsteinscale) THEN goldsteinscale END AS goldsteinscale,
        CASE WHEN isfinite(avgtone) THEN avgtone END AS avgtone
    ),
    CASE WHEN dateadded BETWEEN 10000000000000 AND 99999999999999
        THEN try_strptime(dateadded::VARCHAR, '%Y%m%d%H%M%S') END AS added_time,
    CASE WHEN sqldate BETWEEN 10000000 AND 99999999
        THEN try_strptime(sqldate::VARCHAR, '%Y%m%d')::DATE END AS event_date
FROM news_events
