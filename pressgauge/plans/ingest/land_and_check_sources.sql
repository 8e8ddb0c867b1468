-- uses: validate_sources
SELECT * FROM validate_sources WHERE source <> 'price_bars' AND check_name <> 'copies'
