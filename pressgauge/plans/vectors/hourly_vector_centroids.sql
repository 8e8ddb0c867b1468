-- uses: parsed_events, judged_replies, compact_vector_store
WITH placed AS (
    SELECT DISTINCT globaleventid, actiongeo_countrycode AS country, date_trunc('hour', added_time) AS news_hour
    FROM parsed_events
    WHERE actiongeo_countrycode <> '' AND added_time IS NOT NULL
), components AS (
    SELECT model_id, country, news_hour, generate_subscripts(embedding, 1) - 1 AS slot, unnest(embedding) AS x
    FROM compact_vector_store
    JOIN judged_replies USING (globaleventid, model_id, saved_at)
    JOIN placed USING (globaleventid)
)
SELECT model_id, country, news_hour, slot::INTEGER AS slot, avg(x::DOUBLE) AS component, count(*) AS vector_count
FROM components
GROUP BY ALL
