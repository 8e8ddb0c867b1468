-- uses: score_saved_trees
WITH decided AS (
    SELECT family, label, step::INTEGER AS threshold_percent, (probability > step / 100)::INTEGER AS prediction
    FROM score_saved_trees, range(101) steps(step)
    WHERE split = 'test'
)
SELECT
    family,
    threshold_percent,
    count(*) FILTER (prediction = 1 AND label = 1) AS true_pos,
    count(*) FILTER (prediction = 1 AND label = 0) AS false_pos,
    count(*) FILTER (prediction = 0 AND label = 1) AS false_neg,
    count(*) FILTER (prediction = 0 AND label = 0) AS true_neg,
    avg((prediction = label)::INTEGER) AS accuracy,
    coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
    coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
    coalesce(avg(prediction) FILTER (label = 0), 0) AS false_pos_rate
FROM decided
GROUP BY ALL
