-- uses: entity_records
WITH firsts AS (
    SELECT gkgrecordid, kind, name, min(place) AS place FROM entity_records GROUP BY ALL
), lists AS (
    SELECT gkgrecordid, kind, array_to_string(list(name ORDER BY place)[1:if(kind = 'theme', 4, 10)], ', ') AS names
    FROM firsts
    GROUP BY gkgrecordid, kind
)
SELECT
    gkgrecordid,
    coalesce(max(names) FILTER (kind = 'person'), '') AS processed_persons,
    coalesce(max(names) FILTER (kind = 'organization'), '') AS processed_organizations,
    coalesce(max(names) FILTER (kind = 'location'), '') AS processed_locations,
    coalesce(max(names) FILTER (kind = 'theme'), '') AS processed_themes
FROM news_docs
LEFT JOIN lists USING (gkgrecordid)
GROUP BY gkgrecordid
