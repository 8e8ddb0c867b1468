"""Data-parallel language model training: each replica trains on one partition, then the updates are averaged."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pressgauge.llm.batches import Batches, map_batches, slice_text_batches
from pressgauge.llm.corpus import select_texts, uniform
from pressgauge.llm.language_model.bilinear import LogBilinear
from pressgauge.llm.language_model.vocabulary import (
    LOOKUP_BATCH_BYTES,
    Lexicon,
    Vocabulary,
    build_vocabulary,
    tokenize_texts,
)
from pressgauge.session import MAX_PARTITIONS
from pressgauge.sources.sizing import repartition_if_small

# Target tokens per replica. A small corpus still gets up to FEW_REPLICAS replicas, one per FEW_TOKENS tokens.
REPLICA_TOKENS = 6_000_000
FEW_REPLICAS = 6
FEW_TOKENS = 1_000_000
# Weight updates are quantised to integer multiples of this value, so their sum is independent of aggregation order.
RESOLUTION = 2.0**-10
# Updates are tree-aggregated on the executors in blocks of SLAB_ROWS rows, merging at most FAN_IN replicas at a time.
SLAB_ROWS, FAN_IN = 4096, 64
REPLICA_BLOCK_SCHEMA = "replica long, first long, slab binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and warm-up hyperparameters.

    The network reads ``context`` preceding words as embeddings of dimension ``width``. Up to ``max_common`` repeated
    tokens get their own input and output embeddings, which every task holds in memory. Rarer tokens share embeddings
    by suffix.

    The warm-up gives all replicas the same initial weights, which is required for averaging them. It trains on a
    sample of about ``warm_up_tokens`` tokens. All but the first ``warm_up_words`` vocabulary tokens are initialised
    from the embeddings it learns for their suffix.
    """

    context: int = 3
    width: int = 16
    max_common: int = 2**18
    warm_up_tokens: int = 300_000
    warm_up_passes: int = 4
    warm_up_words: int = 256
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    network: LogBilinear


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on the ``text`` of every document, without truncation.

    The result depends only on the input rows, not on the file layout or the cluster. Null or empty text counts as a
    single end token, and duplicate rows are counted each time. Tokens with equal counts are either all common or all
    rare. With empty input, the end token and any word are equally likely. Other columns are ignored.
    """
    texts, seed = select_texts(documents), config.seed
    vocabulary = build_vocabulary(repartition_if_small(texts), config.max_common)
    lexicon = vocabulary.lexicon
    n_tokens = vocabulary.total
    tied_rows = lexicon.tied_beyond(config.warm_up_words)
    sample_df = texts.filter(
        uniform(seed, "doc_id", "text") * n_tokens < config.warm_up_tokens
    )
    # Each task rebuilds the initial weights locally from the seed and the sparse warm-up updates.
    init_network = partial(
        LogBilinear.initial, lexicon.mass, config.context, config.width, seed
    )
    warm_up_updates = _average_replica_updates(
        _TrainingPass(init_network, lexicon, tied_rows, config.warm_up_passes, seed),
        sample_df,
        1,
        config.width,
    )

    def warm_start() -> LogBilinear:
        return _apply_updates(init_network(), *warm_up_updates).untied(tied_rows)

    n_replicas = min(
        max(
            1,
            min(FEW_REPLICAS, n_tokens // FEW_TOKENS),
            math.ceil(n_tokens / REPLICA_TOKENS),
        ),
        MAX_PARTITIONS,
    )
    full_pass = _TrainingPass(
        warm_start, lexicon, np.arange(len(lexicon.mass), dtype=np.int32), 1, seed + 1
    )
    return LanguageModel(
        vocabulary,
        _apply_updates(
            warm_start(),
            *_average_replica_updates(full_pass, texts, n_replicas, config.width),
        ),
    )


def _partition_by_replica(texts: DataFrame, n_replicas: int, seed: int) -> DataFrame:
    """Create one partition per replica, using a document hash for deterministic assignment and ordering."""
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    hashed_df = texts.select(
        "text",
        doc_hash.alias("draw"),
        pmod(doc_hash, lit(n_replicas)).cast("int").alias("replica"),
    )
    return (
        hashed_df.repartitionById(n_replicas, "replica")
        .sortWithinPartitions("draw")
        .select("text")
    )


@dataclass(frozen=True)
class _TrainingPass:
    """The training task each replica runs on its partition. Word ``i`` uses the embeddings at ``rows[i]``."""

    start: Callable[[], LogBilinear]
    lexicon: Lexicon
    rows: np.ndarray
    repeats: int
    seed: int

    def changes(self, batches: Batches) -> Batches:
        """Train one replica and yield its quantised weight deltas in blocks. The last column flags changed rows."""
        network = self.start()
        replica_id = TaskContext.get().partitionId()
        trained = network.trained(
            self._pieces(batches), self.rows, self.seed + replica_id
        )
        for first_row in range(0, len(network.weights), SLAB_ROWS):
            rows = slice(first_row, first_row + SLAB_ROWS)
            deltas = np.rint(
                (trained.weights[rows] - network.weights[rows]) / RESOLUTION
            )
            if deltas.any():
                block = np.column_stack([deltas, deltas.any(axis=1)]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "replica": [replica_id],
                        "first": [first_row],
                        "slab": [block.tobytes()],
                    }
                )

    def _pieces(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in slice_text_batches(batches, LOOKUP_BATCH_BYTES):
            tokens, lengths = tokenize_texts(chunk["text"])
            yield from [(self.lexicon.of(tokens), lengths)] * self.repeats


def _average_replica_updates(
    training_pass: _TrainingPass, texts: DataFrame, n_replicas: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of updated weight rows and each row's mean delta across the replicas that updated it."""

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(block.as_buffer(), np.int32) for block in blocks["slab"]
        )
        return (
            blocks.select(["replica", "first"])
            .slice(0, 1)
            .append_column("slab", [[total.tobytes()]])
        )

    blocks_df = map_batches(
        _partition_by_replica(texts, n_replicas, training_pass.seed),
        training_pass.changes,
        REPLICA_BLOCK_SCHEMA,
    )
    while n_replicas > 1:
        grouped = blocks_df.selectExpr(
            f"replica DIV {FAN_IN} AS replica", "first", "slab"
        ).groupBy("replica", "first")
        blocks_df = grouped.applyInArrow(sum_blocks, REPLICA_BLOCK_SCHEMA)
        n_replicas = math.ceil(n_replicas / FAN_IN)
    rows = [np.empty(0, np.int64)]
    deltas = [np.empty((0, width), np.float32)]
    summed_blocks = blocks_df.toArrow()
    for first_row, block in zip(
        summed_blocks["first"].to_pylist(), summed_blocks["slab"]
    ):
        sums = np.frombuffer(block.as_buffer(), np.int32).reshape(-1, width + 1)
        updated_rows = np.flatnonzero(sums[:, -1])
        rows.append(first_row + updated_rows)
        deltas.append(
            np.float32(sums[updated_rows, :-1] / sums[updated_rows, -1:] * RESOLUTION)
        )
    return np.concatenate(rows), np.concatenate(deltas)


def _apply_updates(
    network: LogBilinear, rows: np.ndarray, deltas: np.ndarray
) -> LogBilinear:
    network.weights[rows] += deltas
    return network
