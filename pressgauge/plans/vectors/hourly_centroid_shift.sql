-- uses: hourly_vector_centroids
WITH hours AS (
    SELECT model_id, country, news_hour, list(component ORDER BY slot) AS vector, sqrt(sum(component ** 2)) AS norm
    FROM hourly_vector_centroids
    GROUP BY ALL
), steps AS (
    SELECT *, lag(news_hour) OVER w AS previous_hour, lag(vector) OVER w AS previous, lag(norm) OVER w AS previous_norm
    FROM hours
    WINDOW w AS (PARTITION BY model_id, country ORDER BY news_hour)
)
SELECT
    model_id, country, news_hour, previous_hour, norm AS centroid_norm,
    CASE WHEN norm >= 1e-9 AND previous_norm >= 1e-9 THEN
        1 - list_sum(list_transform(vector, lambda x, place: x * previous[place])) / norm / previous_norm
    END AS shift
FROM steps
