-- uses: entity_records
SELECT
    kind,
    name,
    count(*) AS mention_count,
    count(DISTINCT gkgrecordid) AS document_count,
    count(DISTINCT sourcecommonname) AS host_count
FROM entity_records
WHERE name <> ''
GROUP BY ALL
