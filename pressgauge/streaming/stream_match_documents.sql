SELECT
    globaleventid, gkgrecordid, sourceurl, sourcecommonname, v2themes,
    floor((epoch_us(d.ingested_at) - epoch_us(e.ingested_at)) / 1e6)::BIGINT AS gap_seconds
FROM (SELECT DISTINCT globaleventid, sourceurl, ingested_at FROM news_events) e
JOIN (SELECT DISTINCT gkgrecordid, documentidentifier, sourcecommonname, v2themes, ingested_at FROM news_docs) d
    ON documentidentifier = sourceurl
WHERE d.ingested_at BETWEEN e.ingested_at - INTERVAL 24 HOUR AND e.ingested_at + INTERVAL 24 HOUR
