-- uses: event_summaries, summary_components
SELECT
    country, globaleventid, gkgrecordid, added_time, processed_persons, processed_organizations,
    processed_locations, processed_themes, combined, vector_moment
FROM event_summaries
JOIN (SELECT combined, sum((slot + 1) * component) AS vector_moment FROM summary_components GROUP BY ALL)
    USING (combined)
