"""Build each country's extract from the two raw feeds: one event per article, joined with its annotations."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    nullif,
    struct,
    xxhash64,
)

from pressgauge.columns import COUNTRY_CODE_COLUMNS
from pressgauge.functions.entities import (
    ENTITY_SOURCE_COLUMNS,
    ENTITY_LIST_SPECS,
    entity_list_columns,
)
from pressgauge.functions.numbers import finite_or_null
from pressgauge.functions.times import (
    encode_timestamp,
    time_literal,
    parse_date,
    parse_timestamp,
)
from pressgauge.functions.wording import summary
from pressgauge.operators.keys import (
    ROWS_PER_SALT,
    find_hot_keys,
    replicate_across_salts,
    with_salt,
    salted_join,
    join_on_salted_keys,
    get_latest_records,
    reduce_hot_keys,
)
from pressgauge.sources.evolution import require_columns
from pressgauge.sources.files import materialize
from pressgauge.sources.merging import KeyedTable
from pressgauge.sources.schemas import INGEST_DATE_COLUMN
from pressgauge.sources.tiles import TILE_COLUMN, materialize_tiles

ARTICLE_KEY = ("country", "sourceurl")
# Deduplication keeps the event of each article that sorts last by these columns.
EVENT_ORDER = ("dateadded", "globaleventid")
# Rows may be ingested before their event time, so the scan starts this long before the lookback window.
INGEST_TOLERANCE = timedelta(hours=24)
# Above this many countries, use a semi join instead of an IN filter.
MAX_LISTED_COUNTRIES = 1_000
# Columns an extract needs for both summary formats.
SUMMARY_INPUT_COLUMNS = (
    *dict.fromkeys(ENTITY_SOURCE_COLUMNS.values()),
    "event_date",
    "eventcode",
    "quadclass",
    "goldsteinscale",
    "avgtone",
    "actor1name",
    "actor2name",
    "nummentions",
    "numsources",
    "numarticles",
)


@dataclass(frozen=True)
class Lookback:
    """An open-ended window starting ``hours`` before ``as_of``. Rows ingested after ``ingested_by`` are excluded."""

    as_of: datetime
    hours: float
    ingested_by: datetime | None = None

    @property
    def start(self) -> datetime:
        return self.as_of - timedelta(hours=self.hours)

    @property
    def first_ingest_day(self) -> datetime:
        """The first midnight at or after the window start minus the ingest tolerance."""
        earliest = self.start - INGEST_TOLERANCE
        midnight = datetime.combine(earliest.date(), time.min)
        return midnight if midnight == earliest else midnight + timedelta(days=1)

    def covers(self, encoded_time_col: str) -> Column:
        """Return a predicate for rows in the window. It only compares stored columns, so it is fully pushed down."""
        predicate = (col(encoded_time_col) >= encode_timestamp(self.start)) & (
            col("ingested_at") >= time_literal(self.first_ingest_day)
        )
        if self.ingested_by is not None:
            predicate &= col("ingested_at") <= time_literal(self.ingested_by)
        return predicate

    def select(self, feed: DataFrame, encoded_time_col: str) -> DataFrame:
        """Filter the feed to the window, pruning earlier partitions if it is partitioned by ingest date."""
        predicate = self.covers(encoded_time_col)
        if INGEST_DATE_COLUMN in feed.columns:
            predicate &= col(INGEST_DATE_COLUMN) >= time_literal(
                self.first_ingest_day
            ).cast("date")
        return feed.filter(predicate).drop(INGEST_DATE_COLUMN)


def explode_by_country(
    events: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Add ``country``, exploding each event into one row per distinct country among its three codes.

    Keeps only ``countries`` if given, otherwise every non-empty code. A short country list is pushed down to the
    scan as a filter, which avoids shuffling events on a low-cardinality key.
    """
    first, second, third = (col(name) for name in COUNTRY_CODE_COLUMNS)
    country = explode(
        array(first, nullif(second, first), nullif(nullif(third, first), second))
    )
    exploded = events.select(country.alias("country"), "*")
    if countries is None:
        return exploded.filter(col("country") != "")
    if (codes := _country_literals(countries)) is None:
        return exploded.join(countries, "country", "left_semi")
    return exploded.filter(_matches_any_country(codes) & col("country").isin(codes))


def get_latest_per_article(
    country_events: DataFrame, url_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest event for each country and URL. Events with a null URL are treated as one article.

    Pass the keys of a downstream URL join as ``url_keys`` so that the join can reuse this sort order.
    """
    if url_keys:
        return get_latest_records(country_events, [*url_keys, "country"], *EVENT_ORDER)
    # URLs share long prefixes, so sorting by a hash first avoids most string comparisons.
    hashed = country_events.withColumn("_hash", xxhash64(*ARTICLE_KEY))
    return get_latest_records(hashed, ["_hash", *ARTICLE_KEY], *EVENT_ORDER).drop(
        "_hash"
    )


def parse_events(events: DataFrame) -> DataFrame:
    """Parse the encoded times into ``added_time`` and ``event_date``, and replace non-finite metrics with null."""
    return _replace_columns(
        events,
        dateadded=parse_timestamp(col("dateadded")).alias("added_time"),
        sqldate=parse_date(col("sqldate")).alias("event_date"),
        goldsteinscale=finite_or_null(col("goldsteinscale")).alias("goldsteinscale"),
        avgtone=finite_or_null(col("avgtone")).alias("avgtone"),
    )


def join_documents(
    events: DataFrame, docs: DataFrame, slice_rows: int = ROWS_PER_SALT
) -> DataFrame:
    """Left join events with annotations on URL, producing one row per annotation, or one with nulls if none match."""
    events = events.drop("ingested_at")
    annotations = _to_extract_schema(docs)
    joined = salted_join(
        events, annotations, ["sourceurl"], "left", slice_rows, identity=["gkgrecordid"]
    )
    return joined.select(*events.columns, *annotations.drop("sourceurl").columns)


def build_tiled_extract(
    events: DataFrame,
    countries: DataFrame,
    docs: DataFrame,
    buckets: int,
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Like :func:`join_documents`, for the latest event per country and URL, with parsed times and each row's tile.

    Use this when the full extract is persisted. Both feeds are written once into tiles (buckets) by URL, then events
    are deduplicated and joined within each tile. Only events with a hot URL are shuffled, to deduplicate them up front.
    """
    url_key = ["sourceurl"]
    join_keys = ["_hash", TILE_COLUMN, "sourceurl"]
    annotations = _to_extract_schema(docs)

    def deduplicate_hot_urls(hot_url_events: DataFrame) -> DataFrame:
        return get_latest_per_article(
            explode_by_country(hot_url_events, countries)
        ).drop("country")

    def write_tiles(salted_df: DataFrame) -> DataFrame:
        return materialize_tiles(salted_df, [*url_key, "_slice"], buckets).withColumn(
            "_hash", xxhash64(*url_key)
        )

    if (codes := _country_literals(countries)) is not None:
        events = events.filter(_matches_any_country(codes))
    events = reduce_hot_keys(
        events.drop("ingested_at"), "sourceurl", deduplicate_hot_urls, slice_rows
    )
    hot_keys = materialize(find_hot_keys(annotations, url_key, slice_rows))
    event_tiles = write_tiles(replicate_across_salts(events, url_key, hot_keys))
    doc_tiles = write_tiles(with_salt(annotations, url_key, hot_keys, ["gkgrecordid"]))
    articles = parse_events(
        get_latest_per_article(
            explode_by_country(event_tiles, countries), [*join_keys, "_slice"]
        )
    )
    joined = join_on_salted_keys(articles, doc_tiles.hint("merge"), join_keys, "left")
    return joined.select(
        "country",
        *parse_events(events).columns,
        *annotations.drop("sourceurl").columns,
        TILE_COLUMN,
    )


def count_entity_lists_per_url(docs: DataFrame) -> DataFrame:
    """Count annotation ``rows`` per ``sourceurl`` and distinct combination of short entity lists."""
    docs_with_lists = docs.filter(col("documentidentifier").isNotNull()).withColumns(
        entity_list_columns()
    )
    return docs_with_lists.groupBy(
        col("documentidentifier").alias("sourceurl"), *ENTITY_LIST_SPECS
    ).agg(count("*").alias("rows"))


def build_weighted_summaries(events: DataFrame, entity_lists: DataFrame) -> DataFrame:
    """Return each event with each of its summaries as ``combined``, weighted by the extract ``rows`` it represents.

    ``entity_lists`` is the materialized result of :func:`count_entity_lists_per_url`.
    """
    joined = salted_join(
        events, entity_lists, ["sourceurl"], "left", identity=list(ENTITY_LIST_SPECS)
    )
    return with_summary(joined).fillna({"rows": 1})


def with_document_counts(
    events: DataFrame, docs: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add ``documents``, the number of annotation rows for the event's URL, plus any extra aggregates over them.

    Use this instead of :func:`join_documents` when only the join cardinality matters; the count reads just the URL column.
    """
    per_url = docs.groupBy(col("documentidentifier").alias("sourceurl")).agg(
        count("*").alias("documents"), *aggregates
    )
    return events.join(per_url, "sourceurl", "left").fillna({"documents": 0})


def extract_row_count() -> Column:
    """Return the number of extract rows for an event from :func:`with_document_counts`."""
    return greatest(col("documents"), lit(1))


def with_entity_lists_and_summary(extract: DataFrame) -> DataFrame:
    """Add the four short entity lists and ``combined``, the summary text to embed."""
    require_columns(extract, SUMMARY_INPUT_COLUMNS, "The extract")
    return with_summary(extract.withColumns(entity_list_columns()))


def parse_entity_lists(extract: DataFrame) -> DataFrame:
    """Return each annotation's ID and four short entity lists, deduplicated per tile and event date."""
    require_columns(extract, SUMMARY_INPUT_COLUMNS, "The extract")
    keys = [TILE_COLUMN, "gkgrecordid", "event_date"]
    inputs = extract.select(
        *keys, *dict.fromkeys(ENTITY_SOURCE_COLUMNS.values())
    ).distinct()
    return inputs.withColumns(entity_list_columns()).select(*keys, *ENTITY_LIST_SPECS)


def join_entity_lists(extract: DataFrame, entity_lists: DataFrame) -> DataFrame:
    """Repartition the materialized result of :func:`parse_entity_lists` by tile and left join it to the extract."""
    day_key = coalesce(col("event_date").cast("string"), lit(""))
    lists_by_tile = (
        entity_lists.withColumn("_day", day_key)
        .drop("event_date")
        .repartition(TILE_COLUMN)
        .hint("merge")
    )
    joined = extract.withColumn("_day", day_key).join(
        lists_by_tile, [TILE_COLUMN, "gkgrecordid", "_day"], "left"
    )
    return joined.drop("_day").fillna("", list(ENTITY_LIST_SPECS))


def with_summary(df: DataFrame) -> DataFrame:
    """Add ``combined`` to a DataFrame that has the short entity lists. Rows without an annotation get empty lists."""
    return df.fillna("", list(ENTITY_LIST_SPECS)).withColumn(
        "combined", summary(col("event_date"))
    )


def upsert_latest_events(
    table: KeyedTable, country_events: DataFrame, **metadata: object
) -> None:
    """Upsert each article's latest event if it is new, newer or a correction, counting writes in ``times_written``."""
    candidates = get_latest_per_article(country_events)
    if not table.exists():
        table.upsert(candidates.withColumn("times_written", lit(1)), **metadata)
        return
    stored = col("stored")
    is_same_or_newer = struct(*EVENT_ORDER) >= struct(
        *(stored[name].alias(name) for name in EVENT_ORDER)
    )
    has_changed = struct(*candidates.columns) != stored.dropFields("times_written")
    times_written = coalesce(stored["times_written"], lit(0)) + 1
    updates = table.with_stored(materialize(candidates)).filter(
        stored.isNull() | (is_same_or_newer & has_changed)
    )
    table.upsert(
        updates.withColumn("times_written", times_written).drop("stored"), **metadata
    )


def _country_literals(countries: DataFrame) -> list[Column] | None:
    """Return the country codes as literals, or None if there are too many for an IN filter."""
    collected = countries.take(MAX_LISTED_COUNTRIES + 1)
    return (
        [lit(row["country"]) for row in collected]
        if len(collected) <= MAX_LISTED_COUNTRIES
        else None
    )


def _matches_any_country(codes: list[Column]) -> Column:
    first, second, third = (col(name).isin(codes) for name in COUNTRY_CODE_COLUMNS)
    return first | second | third


def _to_extract_schema(docs: DataFrame) -> DataFrame:
    return _replace_columns(
        docs.drop("ingested_at").filter(col("documentidentifier").isNotNull()),
        gkg_date=parse_timestamp(col("gkg_date")).alias("doc_time"),
        documentidentifier=col("documentidentifier").alias("sourceurl"),
    )


def _replace_columns(rows: DataFrame, **replacements: Column) -> DataFrame:
    return rows.select(*(replacements.get(name, name) for name in rows.columns))
