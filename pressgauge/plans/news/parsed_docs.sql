-- Every annotation row with its time parsed.
SELECT
    *,
    CASE WHEN gkg_date BETWEEN 10000000000000 AND 99999999999999
        THEN try_strptime(gkg_date::VARCHAR, '%Y%m%d%H%M%S') END AS doc_time
FROM news_docs
