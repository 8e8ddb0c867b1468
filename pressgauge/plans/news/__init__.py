"""News-only jobs: extracts, summaries, hourly series, entities and approximate statistics."""
