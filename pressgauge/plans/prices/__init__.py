"""Price-only jobs: bars, returns, indicators and baseline forecasts."""
