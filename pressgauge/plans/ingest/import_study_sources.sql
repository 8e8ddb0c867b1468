WITH countries AS (
    SELECT list(DISTINCT country) AS codes FROM market_pairs
), copied AS (
    SELECT
        'news_events' AS source, ingested_at AS row_time, globaleventid::VARCHAR AS row_id,
        [actor1name, actor2name, eventcode, eventbasecode, eventrootcode, actor1geo_countrycode, actor2geo_countrycode,
            actiongeo_countrycode, sourceurl] AS texts,
        [sqldate, isrootevent, quadclass, goldsteinscale, nummentions, numsources, numarticles, avgtone] AS numbers
    FROM news_events, countries
    WHERE dateadded >= 20240111000000 AND ingested_at >= '2024-01-10'
        AND list_has_any(codes, [actor1geo_countrycode, actor2geo_countrycode, actiongeo_countrycode])
    UNION ALL
    SELECT
        'news_docs', ingested_at, gkgrecordid,
        [gkgrecordid, sourcecommonname, documentidentifier, v2themes, v2locations, v2persons, v2organizations, v2tone,
            gcam, allnames, amounts, translationinfo, extras],
        []
    FROM news_docs
    WHERE gkg_date >= 20240111000000 AND ingested_at >= '2024-01-10'
    UNION ALL
    SELECT
        'price_bars', bar_time, symbol, [symbol, exchange_zone],
        [open_price, high_price, low_price, close_price, volume]
    FROM price_bars
    WHERE bar_time >= '2024-01-11' AND bar_time < '2024-04-10' AND symbol IN (SELECT symbol FROM market_pairs)
)
SELECT
    source, row_time::DATE AS row_date, count(*) AS row_count, count(DISTINCT row_id) AS id_count,
    sum(len(texts) - list_count(texts) + len(numbers) - list_count(numbers))::BIGINT AS null_count,
    sum(list_sum(list_transform(texts, lambda text: coalesce(strlen(text), 0))))::BIGINT AS text_bytes
FROM copied
GROUP BY ALL
