-- uses: forecast_features
SELECT *
FROM forecast_features
WHERE split IS NOT NULL AND label IS NOT NULL
