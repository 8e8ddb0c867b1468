"""Key columns and column groups shared across jobs."""

PAIR_KEY = ("country", "symbol")
PAIR_BAR_KEY = (*PAIR_KEY, "bar_time")
BAR_KEY = ("symbol", "bar_time")
COUNTRY_HOUR_KEY = ("country", "news_hour")

COUNTRY_CODE_COLUMNS = (
    "actor1geo_countrycode",
    "actor2geo_countrycode",
    "actiongeo_countrycode",
)
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")

# Model features, in the order that saved models expect.
NEWS_METRIC_COLUMNS = (
    "avg_goldstein",
    "total_mentions",
    "total_sources",
    "total_articles",
    "avg_tone",
    "event_count",
)
INDICATOR_COLUMNS = ("volume_adi", "momentum_rsi", "trend_macd")
FEATURE_COLUMNS = (*NEWS_METRIC_COLUMNS, *INDICATOR_COLUMNS)

# Quantile levels used by all quantile forecasts and reports, and the corresponding forecast columns.
QUANTILE_PERCENTS = (2, 10, 25, 50, 75, 90, 98)
QUANTILE_LEVELS = tuple(percent / 100 for percent in QUANTILE_PERCENTS)
QUANTILE_COLUMNS = tuple(f"q{percent:02d}" for percent in QUANTILE_PERCENTS)
