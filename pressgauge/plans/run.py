"""Shared job context: input tables, settings and the output store."""

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from pressgauge.columns import PAIR_KEY
from pressgauge.functions.numbers import multiset_hash
from pressgauge.functions.times import floor_hour, time_literal
from pressgauge.models.arrays import create_small_df
from pressgauge.operators.bars import as_price_bars, resample_to_utc_hours
from pressgauge.operators.market import pair_series
from pressgauge.operators.news import MAX_LISTED_COUNTRIES, Lookback
from pressgauge.operators.requests import (
    SourceReader,
    fetch_bars_for_symbols,
    fetch_events_for_countries,
)
from pressgauge.operators.series import Series
from pressgauge.settings import Settings
from pressgauge.sources.connections import Connection
from pressgauge.sources.files import Folder, materialize, get_shared_folder
from pressgauge.sources.merging import KeyedTable, Layout
from pressgauge.sources.readers import Location, read_table
from pressgauge.sources.schemas import NEWS_FEEDS
from pressgauge.sources.sizing import collect_bounded
from pressgauge.sources.tables import Table

logger = logging.getLogger(__name__)


class JobRun:
    """Execution context for a single job run."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self.store = self._open_store()
        self._shared: dict[str, DataFrame] = {}

    def once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the DataFrame memoized under ``name`` for this run, calling ``build_fn`` on first access."""
        if name not in self._shared:
            self._shared[name] = build_fn()
        return self._shared[name]

    def location(self, table_name: str) -> Location:
        """Return the location of an input table."""
        return self.settings.location(self.data_dir, table_name)

    def source(self, table_name: str) -> DataFrame:
        """Read an input table with its declared schema.

        Resampled intraday bars are written to ``merged_bars`` on first use.
        """
        if table_name == "price_bars" and self.settings.bar_source == "intraday_bars":
            hourly_df = as_price_bars(
                resample_to_utc_hours(self.source("intraday_bars"))
            )
            return self.once(table_name, lambda: self.write("merged_bars", hourly_df))
        file_format = self.settings.file_format
        optional_columns = self.settings.optional_columns
        return self.once(
            table_name,
            lambda: read_table(
                self.spark,
                table_name,
                self.location(table_name),
                file_format,
                optional_columns,
            ),
        )

    def news(self, table_name: str, lookback: Lookback) -> DataFrame:
        """Read a news feed within the lookback window. For a connection, push down the time and country filters."""
        if isinstance(location := self.location(table_name), Connection):
            return self.once(
                f"{table_name} {lookback}",
                lambda: materialize(self.request_news(location, table_name, lookback)),
            )
        return lookback.select(self.source(table_name), NEWS_FEEDS[table_name][1])

    def request_news(
        self, connection: Connection, table_name: str, lookback: Lookback
    ) -> DataFrame:
        """Query a news feed within the lookback window. Events are also filtered to the run's countries."""
        reader = self._request(connection, table_name)
        predicate = lookback.covers(NEWS_FEEDS[table_name][1])
        return (
            fetch_events_for_countries(reader, predicate, self.countries)
            if table_name == "news_events"
            else reader([predicate])
        )

    def request_bars(self, connection: Connection, predicate: Column) -> DataFrame:
        """Query the raw price bars for the run's symbols, filtered by ``predicate``."""
        return fetch_bars_for_symbols(
            self._request(connection, "price_bars"), predicate, self.pairs
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """The (country, symbol) pairs to analyze."""
        if self.settings.pairs is not None or self.settings.bar_source == "price_bars":
            return self._listed_pairs
        country_codes = [
            code
            for (code,) in collect_bounded(
                self.countries, MAX_LISTED_COUNTRIES, "countries"
            )
        ]
        country_col = explode(lit(country_codes).cast("array<string>")).alias("country")
        return materialize(
            self.source("price_bars")
            .select("symbol")
            .distinct()
            .select(country_col, "symbol")
        )

    @cached_property
    def countries(self) -> DataFrame:
        return self._listed_pairs.select("country").distinct()

    @cached_property
    def countries_digest(self) -> str:
        """A fingerprint of the country set that stays short regardless of the number of countries."""
        count, checksum = self.countries.agg(
            F.count("*"), multiset_hash("country")
        ).first()
        return f"{count}:{checksum}"

    @cached_property
    def symbol_series(self) -> Series:
        """The time series of price bars for each symbol."""
        return Series.measure(
            self.source("price_bars"), ["symbol"], ["bar_time"], self.settings.task_rows
        )

    @cached_property
    def pair_downloads(self) -> DataFrame:
        """The raw price bars that could join to a pair's news."""
        location = self.location("price_bars")
        if (
            isinstance(location, Connection)
            and self.settings.bar_source == "price_bars"
        ):
            return materialize(self.request_bars(location, self.near_news()))
        return self.source("price_bars").filter(self.near_news())

    @cached_property
    def pair_series(self) -> Series:
        """The time series of price bars for each pair."""
        return pair_series(self.pair_downloads, self.pairs, self.settings.task_rows)

    def near_news(self) -> Column:
        """Build a pushdown predicate that drops unrequested symbols and bars older than even a stale snapshot's news."""
        settings = self.settings
        min_news_time = (
            settings.lookback.start - settings.raw_expiry - settings.enriched_expiry
        )
        predicate = col("bar_time") >= floor_hour(time_literal(min_news_time))
        if settings.pairs is not None:
            predicate &= col("symbol").isin({symbol for _, symbol in settings.pairs})
        return predicate

    def table(self, name: str) -> Table:
        return Table(self.store / name)

    def keyed_table(self, name: str, keys: Sequence[str], layout: Layout) -> KeyedTable:
        return KeyedTable(self.store / name, keys, layout)

    def write(self, name: str, rows: DataFrame, **metadata: object) -> DataFrame:
        """Overwrite the named table with ``rows`` and return the persisted DataFrame."""
        return self.table(name).replace(rows, **metadata)

    def report(self, name: str, flagged_df: DataFrame, description: str) -> None:
        """Write flagged rows under ``reports/`` and log a warning if there are any."""
        if count := self.write(f"reports/{name}", flagged_df).count():
            logger.warning(
                "%d %s; see %s/reports/%s", count, description, self.store.path, name
            )

    def side_by_side(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps concurrently, so that one step's short stages can use cores left idle by another."""
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]
            return [future.result() for future in futures]

    @cached_property
    def _listed_pairs(self) -> DataFrame:
        if self.settings.pairs is None:
            return self.source("market_pairs").select(*PAIR_KEY)
        rows = [
            dict(zip(PAIR_KEY, pair, strict=True))
            for pair in sorted(set(self.settings.pairs))
        ]
        return create_small_df(self.spark, rows, "country string, symbol string")

    def _request(self, connection: Connection, table_name: str) -> SourceReader:
        return partial(
            connection.request,
            self.spark,
            table_name,
            optional=self.settings.optional_columns,
        )

    def _open_store(self) -> Folder:
        """Return the output folder for stages, models and reports. It is created on the first write."""
        if self.settings.store_dir is not None:
            return Folder(self.spark, self.settings.store_dir)
        folder = get_shared_folder(self.spark) / f"run-{uuid.uuid4().hex}"
        logger.info("Anything this run stores goes to %s", folder.path)
        return folder
