"""Declared schemas for all input tables."""

_QUOTE_SCHEMA = {
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume": "bigint",
}

SCHEMAS = {
    "news_events": {
        "globaleventid": "bigint",
        "dateadded": "bigint",
        "sqldate": "bigint",
        "actor1name": "string",
        "actor2name": "string",
        "isrootevent": "bigint",
        "eventcode": "string",
        "eventbasecode": "string",
        "eventrootcode": "string",
        "quadclass": "bigint",
        "goldsteinscale": "double",
        "nummentions": "bigint",
        "numsources": "bigint",
        "numarticles": "bigint",
        "avgtone": "double",
        "actor1geo_countrycode": "string",
        "actor2geo_countrycode": "string",
        "actiongeo_countrycode": "string",
        "sourceurl": "string",
        "ingested_at": "timestamp_ntz",
    },
    "news_docs": {
        "gkgrecordid": "string",
        "gkg_date": "bigint",
        "sourcecommonname": "string",
        "documentidentifier": "string",
        "v2themes": "string",
        "v2locations": "string",
        "v2persons": "string",
        "v2organizations": "string",
        "v2tone": "string",
        "gcam": "string",
        "allnames": "string",
        "amounts": "string",
        "translationinfo": "string",
        "extras": "string",
        "ingested_at": "timestamp_ntz",
    },
    "price_bars": {
        "symbol": "string",
        "bar_time": "timestamp_ntz",
        **_QUOTE_SCHEMA,
        "exchange_zone": "string",
        "fetched_at": "timestamp_ntz",
    },
    "intraday_bars": {
        "symbol": "string",
        "local_time": "timestamp_ntz",
        **_QUOTE_SCHEMA,
        "exchange_zone": "string",
    },
    "market_pairs": {"symbol": "string", "country": "string"},
    "event_vectors": {
        "globaleventid": "bigint",
        "model_id": "string",
        "dims": "int",
        "embedding": "array<float>",
        "saved_at": "timestamp_ntz",
    },
    "saved_trees": {
        "tree_id": "bigint",
        "family": "string",
        "nodes": (
            "array<struct<feature:string,threshold:double,left_child:int,right_child:int,"
            "leaf_value:double,cover:bigint>>"
        ),
    },
    "saved_networks": {
        "network_id": "string",
        "layers": "array<struct<weights:array<array<double>>,bias:array<double>>>",
        "head_weights": "array<double>",
        "head_bias": "double",
    },
    "documents": {"doc_id": "bigint", "text": "string"},
}

# Maps each news feed to its ID column and its timestamp column (formatted as yyyyMMddHHmmss).
NEWS_FEEDS = {
    "news_events": ("globaleventid", "dateadded"),
    "news_docs": ("gkgrecordid", "gkg_date"),
}

# The partition column of news feeds that are partitioned by ingestion date.
INGEST_DATE_COLUMN = "ingest_date"


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
