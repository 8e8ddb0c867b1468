"""Text column embedding, with a persistent store that avoids embedding the same text twice."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pressgauge.functions.vectors import SPARSE_VECTOR_TYPE
from pressgauge.models.embedders import Embedder
from pressgauge.models.outages import CircuitBreaker, ModelUnavailableError
from pressgauge.operators.keys import (
    ROWS_PER_SALT,
    find_hot_keys_from_counts,
    replicate_across_salts,
    with_salt,
)
from pressgauge.sources.buckets import BucketedTable
from pressgauge.sources.files import COMPRESSION_OPTIONS, Folder, materialize
from pressgauge.sources.sizing import cores
from pressgauge.sources.snapshots import parameters_folder_name
from pressgauge.sources.tiles import TILE_COLUMN

logger = logging.getLogger(__name__)

EMBEDDING_RESULT_SCHEMA = (
    f"status string, attempts int, wait_seconds int, embedding {SPARSE_VECTOR_TYPE}"
)
STORE_SCHEMA = f"model_id string, run_no int, text_key binary, text string, embedding {SPARSE_VECTOR_TYPE}"
RUN_STATS_SCHEMA = "run_no int, embedded bigint, skipped bigint, failed bigint"
KEY_COLUMNS = ["text_key"]
TEXTS_PER_TASK = 200_000
# Maximum tasks per core in one commit, and minimum commits per run so that progress is saved before the run ends.
WAVES_PER_COMMIT, MIN_COMMITS = 4, 2
# File skipping is worth the extra lookup for batches up to this fraction of the store size.
SMALL_BATCH_RATIO = 0.25


def embed(
    rows: DataFrame, text: str, embedder: Embedder, keep_text: bool = False
) -> DataFrame:
    """Replace a text column with ``status``, ``attempts``, ``wait_seconds`` and the packed ``embedding``.

    Every evaluation of the result calls the embedder again, so materialize it before reusing it.
    """
    passthrough_fields = [
        field for field in rows.schema if keep_text or field.name != text
    ]
    schema = StructType(
        passthrough_fields + StructType.fromDDL(EMBEDDING_RESULT_SCHEMA).fields
    )

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, embedder.texts_per_step):
                chunk = batch.slice(offset, embedder.texts_per_step)
                result = embedder.embed(chunk[text])
                yield pa.record_batch(
                    [*(chunk[field.name] for field in passthrough_fields), *result],
                    names=schema.names,
                )

    if embedder.max_tasks is not None:
        rows = rows.coalesce(embedder.max_tasks)
    return rows.mapInArrow(embed_batches, schema)


def text_key(text: Column) -> Column:
    """Return the binary SHA-256 hash used as a text's key in the store."""
    return unhex(sha2(text, 256))


def join_embeddings_by_tile(
    tiled: DataFrame, text: Column, vectors: DataFrame
) -> DataFrame:
    """Add each text's ``embedding`` from :meth:`EmbeddingStore.vectors_by_tile`, or null if there is none.

    Rows stored in tiles are not shuffled, so very frequent texts do not need salting.
    """
    # Without this, Spark would shuffle the tiled rows whenever the store has more buckets than they do.
    vectors_by_tile = vectors.repartition(TILE_COLUMN).hint("merge")
    joined = tiled.withColumn("text_key", text_key(text)).join(
        vectors_by_tile, [*KEY_COLUMNS, TILE_COLUMN], "left"
    )
    return joined.select(*tiled.columns, "embedding")


@dataclass(frozen=True)
class EmbeddingRunStats:
    """Counts of the distinct texts that a run embedded, skipped as already stored, or failed to embed."""

    run_no: int
    embedded: int
    skipped: int
    failed: int


@dataclass(frozen=True)
class _Offer:
    """A materialized batch of distinct texts (``text``, ``text_key``, ``count``) and its row count."""

    texts: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, text: str, *aggregates: Column) -> "_Offer":
        grouped = rows.groupBy(col(text).alias("text"))
        # Filter on the count: a filter on the text would be pushed below the aggregation and evaluate a derived text twice.
        text_counts = grouped.agg(count(text).alias("count"), *aggregates).filter(
            "count > 0"
        )
        texts = materialize(
            text_counts.withColumn("text_key", text_key(col("text"))),
            **COMPRESSION_OPTIONS,
        )
        return cls(texts, texts.count())


class EmbeddingStore:
    """Persistent store of one vector per model and text. Each model has its own table, bucketed by ``text_key``.

    Only successful embeddings are stored, so failed texts are retried on the next run. Vectors committed by an
    interrupted run are reused, so no text is stored twice. If the model becomes unavailable, the run commits the
    vectors computed so far and raises :class:`~pressgauge.models.outages.ModelUnavailableError`.
    """

    def __init__(self, folder: Folder, embedder: Embedder):
        self._folder, self._embedder = folder, embedder
        self.table = self._table_of(embedder.model_id)

    def read(self) -> DataFrame:
        """Read this model's rows: ``model_id``, ``run_no``, ``text_key``, ``text`` and ``embedding``."""
        return self.table.read()

    def add_missing(
        self, rows: DataFrame, text: str, min_commits: int = MIN_COMMITS
    ) -> EmbeddingRunStats:
        """Embed the distinct values of a column that are not yet stored, committing incrementally."""
        return self._embed_missing(_Offer.of(rows, text), min_commits)

    def lacking(self, rows: DataFrame, text: str) -> DataFrame:
        """Return the distinct values of a column that have no stored vector. Only keys are read from the store."""
        return self._pending(_Offer.of(rows, text)).select(col("text").alias(text))

    def vectors_of(self, rows: DataFrame, text: str) -> DataFrame:
        """Run :meth:`add_missing`, then return ``text_key`` and ``embedding`` for the input texts only."""
        batch = _Offer.of(rows, text)
        self._embed_missing(batch, MIN_COMMITS)
        return self._stored(batch)

    def with_embeddings(
        self, rows: DataFrame, text: str, slice_rows: int = ROWS_PER_SALT
    ) -> DataFrame:
        """Run :meth:`add_missing` followed by :meth:`attach`, computing the text counts only once."""
        batch = _Offer.of(rows, text)
        self._embed_missing(batch, MIN_COMMITS)
        return self._joined(rows, text, batch, slice_rows)

    def vectors_by_tile(self, rows: DataFrame, text: str) -> DataFrame:
        """Like :meth:`vectors_of`, but replicate each vector for every tile that contains its text."""
        batch = _Offer.of(rows, text, collect_set(TILE_COLUMN).alias("tiles"))
        self._embed_missing(batch, MIN_COMMITS)
        tile_keys = batch.texts.select(
            *KEY_COLUMNS, explode("tiles").alias(TILE_COLUMN)
        )
        stored = (
            self._stored(batch)
            if self._is_small(batch)
            else self.read().select(*KEY_COLUMNS, "embedding")
        )
        return self.table.join(stored, tile_keys, tile_keys.count(), "inner")

    def attach(self, rows: DataFrame, text: str) -> DataFrame:
        """Add the stored ``embedding`` of each row's text, or null if there is none."""
        return self._joined(rows, text, _Offer.of(rows, text), ROWS_PER_SALT)

    def refresh(
        self, rows: DataFrame, text: str, max_unused: float = 0.0
    ) -> tuple[EmbeddingRunStats, DataFrame]:
        """Run :meth:`add_missing`, then prune unused texts if their fraction of the store exceeds ``max_unused``.

        Return the run stats and the stored rows before pruning, each with a ``change`` of ``insert``, ``keep``, ``unused``
        or ``delete``. Nothing is pruned if the column has no texts, so an upstream outage cannot empty the store.
        """
        batch = _Offer.of(rows, text)
        stats = self._embed_missing(batch, MIN_COMMITS)
        stored = self.read()
        stored_count = stored.count()
        used_count = batch.size - stats.failed
        if (
            should_prune := batch.size > 0
            and stored_count - used_count > max_unused * stored_count
        ):
            self.table.retain(batch.texts, batch.size)
            logger.info(
                "Dropped %d of %d vectors as unused",
                stored_count - used_count,
                stored_count,
            )
        self.table.note(texts=used_count if should_prune else stored_count)

        with_counts = self.table.join(
            stored, batch.texts.select(*KEY_COLUMNS, "count"), batch.size, "left"
        )
        change_type = (
            when(col("count").isNull(), "delete" if should_prune else "unused")
            .when(col("run_no") == stats.run_no, "insert")
            .otherwise("keep")
        )
        return stats, with_counts.select(*stored.columns, change_type.alias("change"))

    def adopt(self, model_id: str) -> EmbeddingRunStats:
        """Backfill embeddings for all texts stored for another model. A new table inherits that model's bucketing."""
        source_table = self._table_of(model_id)
        if not source_table.exists():
            raise FileNotFoundError(
                f"No vectors of the model {model_id!r} are stored in {self._folder.path}"
            )
        if not self.table.exists():
            self.table.rewrite(source_table.buckets)
        texts = source_table.scan().select("text", *KEY_COLUMNS, lit(1).alias("count"))
        return self._embed_missing(_Offer(texts, texts.count()), MIN_COMMITS)

    def beside(self, model_id: str) -> DataFrame:
        """Left join another model's ``text`` and vector (as ``previous``) to this model's ``run_no`` and ``embedding``.

        Tables with the same bucketing are joined without a shuffle.
        """
        previous = (
            self._table_of(model_id)
            .read()
            .select(*KEY_COLUMNS, "text", col("embedding").alias("previous"))
        )
        return previous.join(
            self.read().select(*KEY_COLUMNS, "run_no", "embedding").hint("merge"),
            KEY_COLUMNS,
            "left",
        )

    def _table_of(self, model_id: str) -> BucketedTable:
        return BucketedTable(
            self._folder / parameters_folder_name({"model_id": model_id}),
            STORE_SCHEMA,
            "text_key",
        )

    def _pending(self, batch: _Offer) -> DataFrame:
        return batch.texts.select("text_key", "text").join(
            self.table.matching(batch.texts, batch.size), KEY_COLUMNS, "anti"
        )

    def _stored(self, batch: _Offer) -> DataFrame:
        matched = self.table.matching(
            batch.texts, batch.size, skip_files=self._is_small(batch)
        )
        return matched.select("text_key", "embedding")

    def _is_small(self, batch: _Offer) -> bool:
        return batch.size <= SMALL_BATCH_RATIO * self.table.notes.get("texts", 0)

    def _joined(
        self, rows: DataFrame, text: str, batch: _Offer, slice_rows: int
    ) -> DataFrame:
        """Filter the store to the batch's texts, then join the vectors to the rows, salting hot keys."""
        keyed_rows = rows.withColumn("text_key", text_key(col(text)))
        hot_keys = find_hot_keys_from_counts(batch.texts, KEY_COLUMNS, slice_rows)
        vectors = replicate_across_salts(self._stored(batch), KEY_COLUMNS, hot_keys)
        joined = with_salt(keyed_rows, KEY_COLUMNS, hot_keys, rows.columns).join(
            vectors, [*KEY_COLUMNS, "_slice"], "left"
        )
        return joined.select(*rows.columns, "embedding")

    def _embed_missing(self, batch: _Offer, min_commits: int) -> EmbeddingRunStats:
        table = self.table
        pending = batch.texts.select("text_key", "text")
        missing_count = batch.size
        run_no = table.notes.get("run_no", 0) + 1
        if run_no > 1:
            pending = materialize(self._pending(batch))
            missing_count = pending.count()
        # An interrupted run may have stored more rows than it recorded in the table metadata.
        stored_count = max(table.notes.get("texts", 0), batch.size - missing_count)
        table.reserve(stored_count + missing_count)
        table.note(run_no=run_no)

        num_cores = cores(table.spark)
        texts_per_commit = (
            self._embedder.texts_per_commit
            or WAVES_PER_COMMIT * num_cores * TEXTS_PER_TASK
        )
        num_commits = max(
            math.ceil(missing_count / texts_per_commit), min(min_commits, missing_count)
        )
        pending = pending.withColumn(
            "part", pmod(xxhash64("text_key"), lit(max(num_commits, 1)))
        )
        if num_commits > MIN_COMMITS:
            # Partition by part so that each commit reads only its own texts.
            pending = materialize(
                pending.hint("rebalance", "part"), partition_by=["part"]
            )

        outages = table.spark.sparkContext.accumulator(0)
        breaker = CircuitBreaker(self._embedder, lambda: outages.add(1))
        embedded_count = 0
        run_columns = (
            lit(self._embedder.model_id).alias("model_id"),
            lit(run_no).alias("run_no"),
        )
        for part in range(num_commits):
            # Partition the texts by bucket before embedding, so the vectors are written without a shuffle.
            texts = pending.filter(col("part") == part).drop("part")
            commit_size = missing_count // num_commits
            texts = table.placed(texts, max(num_cores, commit_size // TEXTS_PER_TASK))
            vectors = embed(texts, "text", breaker, keep_text=True).filter(
                "status = 'ok'"
            )
            embedded_count += table.append(
                vectors.select(*run_columns, "text_key", "text", "embedding"),
                commit_size,
            )
            if outages.value:
                break
        table.note(texts=stored_count + embedded_count)
        if outages.value:
            raise ModelUnavailableError(
                f"The model {breaker.model_id!r} stopped answering after {embedded_count:,} of {missing_count:,} texts. "
                "Those are stored, and the next run continues with the rest"
            )

        stats = EmbeddingRunStats(
            run_no,
            embedded_count,
            skipped=batch.size - missing_count,
            failed=missing_count - embedded_count,
        )
        logger.log(logging.WARNING if stats.failed else logging.INFO, "%s", stats)
        return stats
