-- uses: extract_country_news, document_entity_lists
-- The extract with its short entity lists and its summary.
SELECT
    e.*,
    coalesce(l.processed_persons, '') AS processed_persons,
    coalesce(l.processed_organizations, '') AS processed_organizations,
    coalesce(l.processed_locations, '') AS processed_locations,
    coalesce(l.processed_themes, '') AS processed_themes,
    'On ' || coalesce(strftime(event_date, '%Y-%m-%d 00:00:00'), 'an unknown date')
        || ', an event occurred with the following details.'
        || ' Involved persons: ' || coalesce(nullif(processed_persons, ''), 'None mentioned')
        || '. Involved organizations: ' || coalesce(nullif(processed_organizations, ''), 'None mentioned')
        || '. Locations: ' || coalesce(nullif(processed_locations, ''), 'None mentioned')
        || '. Themes associated: ' || coalesce(nullif(processed_themes, ''), 'None mentioned') || '.' AS combined
FROM extract_country_news e
LEFT JOIN document_entity_lists l USING (gkgrecordid)
