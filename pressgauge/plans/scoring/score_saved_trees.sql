-- uses: tree_outputs
SELECT *
FROM tree_outputs
WHERE split IS NOT NULL AND label IS NOT NULL
