-- uses: annotation_summaries, annotation_components
SELECT gkgrecordid, combined, count(*)::INTEGER AS nonzeros, sum((slot + 1) * component) AS vector_moment
FROM annotation_summaries
JOIN annotation_components USING (gkgrecordid)
GROUP BY ALL
