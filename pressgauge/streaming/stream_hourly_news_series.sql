-- uses: hourly_measures
SELECT *
FROM hourly_measures
