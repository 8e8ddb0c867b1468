-- uses: parsed_docs, document_entity_lists
-- The summary of each distinct annotation.
SELECT DISTINCT
    gkgrecordid,
    'On ' || coalesce(strftime(doc_time, '%Y-%m-%d 00:00:00'), 'an unknown date')
        || ', an event occurred with the following details.'
        || ' Involved persons: ' || coalesce(nullif(processed_persons, ''), 'None mentioned')
        || '. Involved organizations: ' || coalesce(nullif(processed_organizations, ''), 'None mentioned')
        || '. Locations: ' || coalesce(nullif(processed_locations, ''), 'None mentioned')
        || '. Themes associated: ' || coalesce(nullif(processed_themes, ''), 'None mentioned') || '.' AS combined
FROM parsed_docs
JOIN document_entity_lists USING (gkgrecordid)
