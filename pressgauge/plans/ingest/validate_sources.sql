-- uses: parsed_events, parsed_docs
WITH crowded AS (
    SELECT 1 FROM price_bars GROUP BY symbol, date_trunc('hour', bar_time) HAVING count(DISTINCT bar_time) > 1
), findings AS (
    SELECT 'news_events' AS source, unnest([
        ('rows', '*', count(*)),
        ('copies', '*', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM news_events))),
        ('missing', 'sqldate', count(*) - count(sqldate)),
        ('missing', 'eventcode', count(*) - count(nullif(eventcode, ''))),
        ('missing', 'avgtone', count(*) - count(avgtone)),
        ('missing', 'goldsteinscale', count(*) - count(goldsteinscale)),
        ('missing', 'quadclass', count(*) - count(quadclass)),
        ('missing', 'actor1name', count(*) - count(nullif(actor1name, ''))),
        ('missing', 'actor2name', count(*) - count(nullif(actor2name, ''))),
        ('missing', 'nummentions', count(*) - count(nummentions)),
        ('missing', 'numsources', count(*) - count(numsources)),
        ('missing', 'numarticles', count(*) - count(numarticles)),
        ('missing', 'sourceurl', count(*) - count(nullif(sourceurl, ''))),
        ('bad_time', 'dateadded', count(dateadded) - count(added_time)),
        ('bad_time', 'sqldate', count(sqldate) - count(event_date))
    ]) AS finding
    FROM parsed_events
    UNION ALL
    SELECT 'news_docs' AS source, unnest([
        ('rows', '*', count(*)),
        ('copies', '*', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM news_docs))),
        ('missing', 'v2persons', count(*) - count(nullif(v2persons, ''))),
        ('missing', 'v2organizations', count(*) - count(nullif(v2organizations, ''))),
        ('missing', 'v2locations', count(*) - count(nullif(v2locations, ''))),
        ('missing', 'v2themes', count(*) - count(nullif(v2themes, ''))),
        ('missing', 'documentidentifier', count(*) - count(nullif(documentidentifier, ''))),
        ('bad_time', 'gkg_date', count(gkg_date) - count(doc_time))
    ]) AS finding
    FROM parsed_docs
    UNION ALL
    SELECT 'price_bars' AS source, unnest([
        ('rows', '*', count(*)),
        ('copies', '*', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_bars))),
        ('missing', 'close_price', count(*) FILTER (close_price IS NULL OR NOT isfinite(close_price))),
        ('zero', 'close_price', count(*) FILTER (close_price = 0)),
        ('crowded_hour', 'bar_time', (SELECT count(*) FROM crowded))
    ]) AS finding
    FROM price_bars
)
SELECT source, finding[1] AS check_name, finding[2] AS subject, finding[3] AS hits
FROM findings
