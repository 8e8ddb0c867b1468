-- uses: event_summaries, summary_components
SELECT combined, run_no, count(*)::INTEGER AS nonzeros, sum((slot + 1) * component) AS vector_moment
FROM (SELECT combined, if(min(added_time) < '2024-03-01', 1, 2) AS run_no FROM event_summaries GROUP BY ALL)
JOIN summary_components USING (combined)
GROUP BY ALL
