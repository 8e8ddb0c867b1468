"""Factories for test input rows. All names, URLs, prices and malformed records are synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pressgauge.functions.times import encode_timestamp
from pressgauge.sources.schemas import SCHEMAS

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
NOON = datetime(2024, 2, 1, 12)


def make_event(
    number: int, time: datetime = NOON, country: str = "ZA", **values
) -> dict:
    return {
        "globaleventid": number,
        "dateadded": encode_timestamp(time),
        "sqldate": encode_timestamp(time) // 10**6,
        "quadclass": 1,
        "goldsteinscale": float(number % 7),
        "nummentions": 1 + number % 5,
        "numsources": 1,
        "numarticles": 2,
        "avgtone": number % 11 - 5.0,
        "actiongeo_countrycode": country,
        "sourceurl": f"https://made-up.example/{number}",
        "ingested_at": time,
        **values,
    }


def make_doc(record_id: str, url: str | None, time: datetime = NOON, **values) -> dict:
    row = {
        "gkgrecordid": record_id,
        "gkg_date": encode_timestamp(time),
        "documentidentifier": url,
        "ingested_at": time,
    }
    return {**row, "v2themes": "TRADE,1;", **values}


def make_bar(symbol: str, time: datetime, close: float | None, **values) -> dict:
    ohlcv = {
        "open_price": 10.0,
        "high_price": 20.0,
        "low_price": 5.0,
        "close_price": close,
        "volume": 100,
    }
    return {
        "symbol": symbol,
        "bar_time": time,
        **ohlcv,
        "exchange_zone": "Europe/Berlin",
        "fetched_at": time,
        **values,
    }


def make_local_bar(time: datetime, zone: str, price: float | None, **values) -> dict:
    prices = dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price"), price
    )
    return {
        "symbol": f"LOCAL {zone}",
        "local_time": time,
        **prices,
        "volume": 1,
        "exchange_zone": zone,
        **values,
    }


def make_embedding_response(
    number: int,
    vector: list | None,
    time: datetime = NOON,
    model_id: str = "text-32",
    dims: int = 2,
) -> dict:
    return {
        "globaleventid": number,
        "model_id": model_id,
        "dims": dims,
        "embedding": vector,
        "saved_at": time,
    }


def pairs(*entries: tuple[str, str]) -> list[dict]:
    return [{"country": country, "symbol": symbol} for country, symbol in entries]


def write_tables(output_dir: Path, like: Path, keep: bool, **rows: list[dict]) -> Path:
    """Write every input table with ``rows``, using the schemas of the Parquet files in ``like``.

    The existing rows in ``like`` are included if ``keep`` is true, and for any ``saved_*`` table not in ``rows``.
    """
    for name in SCHEMAS:
        template = pq.read_table(like / f"{name}.parquet")
        base_table = (
            template
            if keep or (name.startswith("saved_") and name not in rows)
            else template.slice(0, 0)
        )
        new_table = pa.Table.from_pylist(rows.get(name, []), template.schema)
        pq.write_table(
            pa.concat_tables([base_table, new_table]), output_dir / f"{name}.parquet"
        )
    return output_dir


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return rows by table name that cover boundary values, ties, DST transitions and non-finite values."""
    return {
        "news_events": _make_edge_case_events(),
        "news_docs": _make_edge_case_docs(),
        "price_bars": _make_edge_case_bars(),
        "intraday_bars": _make_edge_case_local_bars(),
        "event_vectors": _make_edge_case_responses(),
        "market_pairs": pairs(
            *(
                ("ZA", symbol)
                for symbol in ("GAPS", "FLAT", "TWO", "ONE", "LATE", "NIGHT", "NOBARS")
            ),
            ("", "GAPS"),
        ),
        "documents": [
            {"doc_id": -i, "text": text}
            for i, text in enumerate(
                [None, "", " .,;\n", "ÄB äb AB\tab\r\n x", "\x00 \U0001f600"], start=1
            )
        ],
    }


def _make_edge_case_events() -> list[dict]:
    start = datetime(2024, 1, 11)
    return [
        *(make_event(-100 - day, NOON + day * DAY) for day in range(60)),
        make_event(-1, start, ingested_at=start - DAY),
        make_event(-2, start - timedelta(seconds=1), ingested_at=start),
        make_event(-3, start, ingested_at=start - DAY - timedelta(microseconds=1)),
        make_event(
            -4, datetime(2024, 3, 10, 2, 30), avgtone=math.inf, goldsteinscale=-math.inf
        ),
        make_event(-5, dateadded=20240230120000, sqldate=20230229),
        make_event(-6, dateadded=20240201120060, sqldate=-20240201),
        make_event(-7, dateadded=202402011200000, sqldate=2**62),
        make_event(
            -8,
            avgtone=-0.00025,
            goldsteinscale=12345678.5,
            nummentions=None,
            actor1name=" ",
            eventcode="",
        ),
        make_event(
            -9, country="", avgtone=1e-7, goldsteinscale=0.1 + 0.2, sourceurl=""
        ),
        *[
            make_event(
                -10,
                actor1geo_countrycode="ZA",
                actor2geo_countrycode="ZA",
                sourceurl="tie",
            )
        ]
        * 3,
        make_event(-11, sourceurl="tie", ingested_at=NOON + 40 * DAY),
        make_event(-12, sourceurl=None),
        make_event(-13, NOON + HOUR, sourceurl=None),
        make_event(-14, NOON + 3 * HOUR, sourceurl="moved"),
        make_event(-15, datetime(2024, 4, 5), sourceurl="moved"),
    ]


def _make_edge_case_docs() -> list[dict]:
    many_persons = ";".join(f"Name {i},1" for i in range(15))
    return [
        *[
            make_doc(
                "twice",
                "tie",
                v2persons="A,1; A,2;;\nB C,3,4",
                v2locations="1#N##X;bad#record;#\n#C2",
            )
        ]
        * 2,
        make_doc(
            "empty",
            "",
            v2themes=";",
            v2persons=many_persons,
            v2organizations="\U0001f600,1;～,2",
        ),
        make_doc("no url", None),
        make_doc("day after", "tie", NOON + DAY),
        make_doc(
            "just too late", "tie", ingested_at=NOON + DAY + timedelta(microseconds=1)
        ),
        make_doc(
            "half a second early", "tie", ingested_at=NOON - timedelta(milliseconds=500)
        ),
        make_doc("bad time", "moved", gkg_date=20241301000000),
    ]


def _make_edge_case_bars() -> list[dict]:
    closes = [
        None,
        math.nan,
        10.0,
        11.0,
        None,
        0.0,
        0.0,
        12.0,
        math.inf,
        12.0,
        9.5,
        -3.0,
    ]
    return [
        *(
            make_bar("GAPS", NOON + day * DAY, closes[day % len(closes)])
            for day in range(60)
        ),
        make_bar("GAPS", NOON + 3 * DAY, None, fetched_at=NOON + 65 * DAY, volume=None),
        make_bar("GAPS", NOON + 57 * DAY, 0.0, fetched_at=NOON + 75 * DAY),
        make_bar(
            "GAPS",
            NOON + 9 * DAY + timedelta(minutes=30),
            13.0,
            fetched_at=NOON + 70 * DAY,
        ),
        *(
            make_bar("FLAT", NOON + day * DAY, 40_000.1, high_price=5.0, volume=0)
            for day in range(60)
        ),
        *(
            make_bar("TWO", NOON + day * DAY, 10.0 + day, exchange_zone="+02:00")
            for day in range(2)
        ),
        make_bar("ONE", NOON, 10.0, exchange_zone="europe/berlin"),
        *(
            make_bar("LATE", NOON + day * DAY, 10.0 + day, exchange_zone="Nowhere")
            for day in range(53, 58)
        ),
        make_bar(
            "NIGHT", datetime(2024, 3, 10, 7, 30), 1.0, exchange_zone="America/New_York"
        ),
        make_bar(
            "NIGHT", datetime(2024, 1, 10, 18, 15), 1.0, exchange_zone="Asia/Kathmandu"
        ),
    ]


def _make_edge_case_local_bars() -> list[dict]:
    ambiguous_time = datetime(2024, 4, 7, 2, 30)
    nonexistent_time = datetime(2024, 3, 10, 2, 30)
    return [
        *(
            make_local_bar(ambiguous_time, "Australia/Sydney", price)
            for price in (3.0, 2.0, 2.0, None, math.nan, math.inf)
        ),
        make_local_bar(nonexistent_time, "America/New_York", 0.0, volume=None),
        make_local_bar(NOON, "Asia/Kolkata", None),
        *(
            make_local_bar(NOON, zone, 1.0)
            for zone in ("UTC", "+05:30", " Asia/Tokyo", "")
        ),
    ]


def _make_edge_case_responses() -> list[dict]:
    return [
        *[make_embedding_response(-100, [1.0, 0.0])] * 2,
        make_embedding_response(-100, [0.0] * 5, NOON + DAY),
        make_embedding_response(-101, [0.0, 1.0, 1.0], dims=3),
        make_embedding_response(-102, [0.0, None]),
        make_embedding_response(-103, [], dims=0),
        make_embedding_response(-104, [math.inf, 1.0]),
        make_embedding_response(-105, None),
        make_embedding_response(-106, [1.0, 1.0], model_id="TEXT-32"),
        make_embedding_response(-8, [-1.0, 0.0]),
        make_embedding_response(-999, [1.0, 1.0]),
    ]
