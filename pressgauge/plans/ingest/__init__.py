"""Jobs that ingest raw feeds into maintained tables and validate them."""
