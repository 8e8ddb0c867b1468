-- One row per record of each distinct annotation's lists, with its place in the list. Empty names are kept.
WITH docs AS (
    SELECT DISTINCT ON (gkgrecordid) * FROM news_docs
), lists AS (
    SELECT
        gkgrecordid,
        sourcecommonname,
        unnest(['person', 'organization', 'theme', 'place', 'location']) AS kind,
        string_split(unnest([v2persons, v2organizations, v2themes, v2locations, v2locations]), ';') AS records
    FROM docs
), records AS (
    SELECT gkgrecordid, sourcecommonname, kind, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM lists
), named AS (
    SELECT *, CASE kind
        WHEN 'place' THEN string_split(record, '#')[2]
        WHEN 'location' THEN string_split(record, '#')[3]
        ELSE replace(string_split(record, ',')[1], ' ', '_')
    END AS name
    FROM records
)
SELECT gkgrecordid, sourcecommonname, kind, name, place
FROM named
WHERE kind NOT IN ('place', 'location') OR len(string_split(record, '#')) >= 3
