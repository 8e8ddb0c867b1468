"""Pipeline stages from the raw feeds to hourly news, with snapshot caching."""

import logging
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pressgauge.functions.entities import ENTITY_LIST_SPECS
from pressgauge.functions.vectors import SPARSE_VECTOR_TYPE
from pressgauge.functions.wording import summary
from pressgauge.operators import news
from pressgauge.operators.embedding import EmbeddingStore, join_embeddings_by_tile
from pressgauge.operators.hourly import (
    hourly_measures,
    build_hourly_series,
    build_hourly_series_from_summaries,
)
from pressgauge.operators.news import Lookback
from pressgauge.operators.totals import MEASURE_INPUT_COLUMNS
from pressgauge.plans.run import JobRun
from pressgauge.sources.files import COMPRESSION_OPTIONS, materialize
from pressgauge.sources.sizing import repartition_if_small
from pressgauge.sources.snapshots import Snapshot, SnapshotStore
from pressgauge.sources.tiles import (
    TILE_COLUMN,
    estimate_bucket_count,
    tiled_join_scope,
    with_tile,
)

logger = logging.getLogger(__name__)

ENRICHMENT_COLUMNS = (*ENTITY_LIST_SPECS, "combined", "embedding")
# Summaries embedded by a streaming job. Their vectors are stored only in the vector store.
STREAMED_SUMMARIES_TABLE = "live/summaries"


class NewsStages:
    """News pipeline stages for a run's countries and one lookback, whose ``as_of`` also decides snapshot freshness."""

    def __init__(self, run: JobRun, lookback: Lookback | None = None):
        self.run = run
        self.lookback = lookback or run.settings.lookback

    def country_events(self) -> DataFrame:
        """Returns the raw events in the lookback window, exploded to one row per referenced country."""
        return news.explode_by_country(
            self.run.news("news_events", self.lookback), self.run.countries
        )

    def articles(self) -> DataFrame:
        """Returns the latest event per country and URL, with parsed timestamps."""
        return news.parse_events(news.get_latest_per_article(self.country_events()))

    def annotations(self) -> DataFrame:
        """Returns the annotation rows in the lookback window."""
        return self.run.news("news_docs", self.lookback)

    def joined(self) -> DataFrame:
        """Returns the extract without materializing it, so that jobs benefit from column pruning."""
        return news.join_documents(self.articles(), self.annotations())

    def extract(self) -> Snapshot:
        """Returns the extract snapshot, rebuilding it if it is missing or stale."""
        if snapshot := self._fresh(self._raw_store):
            return snapshot
        events = self.run.news("news_events", self.lookback)
        docs = self.annotations()
        num_buckets = estimate_bucket_count(events, docs)
        with tiled_join_scope(self.run.spark):
            extract_df = news.build_tiled_extract(
                events, self.run.countries, docs, num_buckets
            )
            return self._keep(
                self._raw_store, extract_df, self.lookback.as_of, num_buckets
            )

    def enriched(self) -> Snapshot:
        """Returns the extract snapshot enriched with entity lists, summaries and embeddings.

        A fresh snapshot skips all upstream stages. On a rebuild, the wide extract rows stay in their tiles, and only
        distinct summaries and their vectors are shuffled.
        """
        if snapshot := self._fresh(self._enriched_store):
            return snapshot
        extract = self.extract()
        with tiled_join_scope(self.run.spark):
            enriched_df = news.with_summary(self._embedded(extract))
            return self._keep(
                self._enriched_store,
                enriched_df.select(*extract.rows.columns, *ENRICHMENT_COLUMNS),
                extract.data_time,
            )

    def summaries(self) -> DataFrame:
        """Returns events with each summary in ``combined`` and the number of extract rows it represents in ``rows``.

        Uses a fresh snapshot if available. Otherwise reads only the URL and the four entity lists of each annotation,
        without building the extract.
        """
        if snapshot := self._fresh(self._enriched_store):
            return snapshot.rows.withColumn("rows", lit(1))
        if snapshot := self._fresh(self._raw_store):
            return news.with_entity_lists_and_summary(snapshot.rows).withColumn(
                "rows", lit(1)
            )
        return news.build_weighted_summaries(
            self.articles(),
            materialize(
                news.count_entity_lists_per_url(
                    repartition_if_small(self.annotations())
                )
            ),
        )

    def series(self) -> DataFrame:
        """Returns the six measures and mean embedding per country and hour, using the enriched snapshot if fresh."""
        if snapshot := self._fresh(self._enriched_store):
            return build_hourly_series(snapshot.rows)
        timestamped_df = self.summaries().filter("added_time IS NOT NULL")
        summaries = materialize(
            timestamped_df.select(
                "country", "added_time", *MEASURE_INPUT_COLUMNS, "combined", "rows"
            )
        )
        return build_hourly_series_from_summaries(
            summaries, get_embedding_store(self.run).vectors_of(summaries, "combined")
        )

    def hourly(self, keep: bool = False) -> DataFrame:
        """Materializes the six measures per country and hour, saving them for later runs if ``keep`` is set.

        Uses a fresh snapshot if available. Otherwise annotations are counted per URL instead of joined in full,
        because the measures do not need their text.
        """
        if (self.run.store / "snapshots").exists():
            if snapshot := self._fresh(self._hourly_store):
                return snapshot.rows
            if snapshot := self._fresh(self._enriched_store) or self._fresh(
                self._raw_store
            ):
                return materialize(hourly_measures(snapshot.rows))
        articles_with_counts = news.with_document_counts(
            self.articles(), self.annotations()
        )
        measures = hourly_measures(articles_with_counts, news.extract_row_count())
        return (
            self._keep(self._hourly_store, measures, self.lookback.as_of).rows
            if keep
            else materialize(measures)
        )

    def _embedded(self, extract: Snapshot) -> DataFrame:
        """Adds the entity lists and summary ``embedding``. The summary text is omitted, as it duplicates the lists."""
        if (tiled_df := extract.tiled) is None:
            tiled_df = with_tile(
                extract.rows,
                ["sourceurl", "gkgrecordid"],
                estimate_bucket_count(extract.rows),
            )
        entity_lists = materialize(
            news.parse_entity_lists(tiled_df), **COMPRESSION_OPTIONS
        )
        joined_df = news.join_entity_lists(tiled_df, entity_lists)
        if extract.rows.isEmpty():
            logger.warning(
                "No news was found for these countries and this lookback, so nothing is enriched or stored"
            )
            return joined_df.withColumn("embedding", lit(None).cast(SPARSE_VECTOR_TYPE))
        vectors = get_embedding_store(self.run).vectors_by_tile(
            news.with_summary(entity_lists), "combined"
        )
        return join_embeddings_by_tile(joined_df, summary(col("event_date")), vectors)

    @cached_property
    def _hourly_store(self) -> SnapshotStore:
        return self._store("hourly", self.run.settings.raw_expiry)

    @cached_property
    def _raw_store(self) -> SnapshotStore:
        return self._store("extract", self.run.settings.raw_expiry)

    @cached_property
    def _enriched_store(self) -> SnapshotStore:
        settings = self.run.settings
        return self._store(
            "enriched", settings.enriched_expiry, model_id=settings.embedder.model_id
        )

    def _store(
        self, stage: str, max_age: timedelta, **stage_parameters: object
    ) -> SnapshotStore:
        parameters = {
            "sources": [
                str(self.run.location(table)) for table in ("news_events", "news_docs")
            ],
            "countries": self.run.countries_digest,
            "lookback_hours": self.lookback.hours,
            "hides_later_arrivals": self.lookback.ingested_by is not None,
            **stage_parameters,
        }
        return SnapshotStore(self.run.store / f"snapshots/{stage}", parameters, max_age)

    def _fresh(self, store: SnapshotStore) -> Snapshot | None:
        return store.fresh(self.lookback.as_of) if self.run.settings.use_cache else None

    def _keep(
        self,
        store: SnapshotStore,
        df: DataFrame,
        data_time: datetime,
        num_buckets: int | None = None,
    ) -> Snapshot:
        if self.run.settings.use_cache:
            return store.save(df, self.lookback.as_of, data_time, num_buckets)
        return Snapshot(materialize(df.drop(TILE_COLUMN)), data_time, reused=False)


def get_hourly_news(run: JobRun, keep: bool = False) -> DataFrame:
    """Returns the hourly measures for the run's lookback window, computed once and shared across its steps."""
    return run.once("hourly_news", lambda: NewsStages(run).hourly(keep))


def get_embedding_store(run: JobRun) -> EmbeddingStore:
    """Returns the run's persistent store of summary embeddings."""
    return EmbeddingStore(run.store / "embeddings", run.settings.embedder)
