-- uses: parsed_events, parsed_docs
-- The id, time and ingestion time of every row of both news feeds.
SELECT 'news_events' AS source, globaleventid::VARCHAR AS row_id, added_time AS news_time, ingested_at
FROM parsed_events
UNION ALL
SELECT 'news_docs', gkgrecordid, doc_time, ingested_at
FROM parsed_docs
