"""Embedders turn a batch of texts into vectors inside a task. Any model or function of texts can be made into one."""

import hashlib
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import ClassVar, NamedTuple, Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.model_cache import ModelCache

from pressgauge.functions.vectors import build_sparse_vectors

logger = logging.getLogger(__name__)

DEFAULT_EMBEDDING_DIM = 1536
# The most texts that an embedder gets at once, which bounds the memory that a task needs for wide, dense vectors.
TEXTS_PER_BATCH = 2048
# Lowers A to Z and turns every character that separates tokens into a space.
SEPARATORS = b"\t\n\r.,:;"
NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + SEPARATORS,
    ascii_lowercase.encode() + b" " * len(SEPARATORS),
)

BatchModel = Callable[[list[str]], Sequence[Sequence[float]]]


class EmbeddingResult(NamedTuple):
    """What became of each text. ``status`` is ``ok``, ``empty``, ``rate_limited``, ``failed`` or ``unavailable``."""

    status: pa.Array
    attempts: pa.Array
    wait_seconds: pa.Array
    embedding: pa.Array


@runtime_checkable
class Embedder(Protocol):
    """What embeds texts.

    Attributes:
        model_id: Tells the stored vectors of different models apart.
        max_tasks: The most tasks that may call the model at once, if a service sets a limit.
        texts_per_step: How many texts :meth:`embed` gets at once. An outage is noticed between two steps.
        texts_per_commit: How much work a stop may lose. None means a few tasks for every core.
    """

    model_id: str
    max_tasks: int | None
    texts_per_step: int
    texts_per_commit: int | None

    def embed(self, texts: pa.Array) -> EmbeddingResult: ...


class RateLimitError(Exception):
    """Raised by an embedding function when the service asks the caller to slow down."""


@dataclass(frozen=True)
class HashingEmbedder:
    """An offline embedder: token counts, hashed into slots and scaled to unit length. It measures word overlap."""

    width: int = DEFAULT_EMBEDDING_DIM
    max_tasks: int | None = None
    texts_per_commit: int | None = None
    texts_per_step: ClassVar[int] = TEXTS_PER_BATCH

    @property
    def model_id(self) -> str:
        return f"hashing-{self.width}"

    def embed(self, texts: pa.Array) -> EmbeddingResult:
        normalized = [
            text.translate(NORMALIZATION_TABLE)
            for text in texts.fill_null("").cast(pa.binary()).to_pylist()
        ]
        lists = pc.split_pattern(pa.array(normalized, pa.binary()), " ")
        is_token = pc.not_equal(lists.flatten(), b"")
        vocabulary = lists.flatten().filter(is_token).dictionary_encode()
        digests = b"".join(
            hashlib.md5(token).digest()[:4]
            for token in vocabulary.dictionary.to_pylist()
        )
        slots = (np.frombuffer(digests, ">u4") % self.width)[
            vocabulary.indices.to_numpy()
        ]

        owners = pc.list_parent_indices(lists).filter(is_token).to_numpy()
        cells, counts = np.unique(owners * self.width + slots, return_counts=True)
        owners, slots = np.divmod(cells, self.width)
        lengths = np.sqrt(np.bincount(owners, counts.astype(float) ** 2))

        empty = pc.equal(texts, "").fill_null(True)
        return EmbeddingResult(
            pc.if_else(empty, "empty", "ok"),
            pc.invert(empty).cast(pa.int32()),
            pa.array(np.zeros(len(texts), np.int32)),
            build_sparse_vectors(
                self.width,
                np.bincount(owners, minlength=len(texts)),
                slots,
                counts / lengths[owners],
                empty,
            ),
        )


@dataclass(frozen=True)
class RetryPolicy:
    """Which errors are worth another call, how many calls are made, and how the doubling waits are spent."""

    retry_on: tuple[type[Exception], ...] = (RateLimitError,)
    max_attempts: int = 5
    first_wait_seconds: int = 1
    max_wait_seconds: int = 60
    sleep: Callable[[float], None] = time.sleep

    def call(self, request: Callable[[], np.ndarray]) -> "Reply":
        """Makes a request, and repeats it while it is rate-limited. No error escapes."""
        waited = 0
        for attempt in range(1, self.max_attempts + 1):
            try:
                return Reply("ok", attempt, waited, request())
            except self.retry_on:
                if attempt < self.max_attempts:
                    wait = min(
                        self.first_wait_seconds * 2 ** (attempt - 1),
                        self.max_wait_seconds,
                    )
                    self.sleep(wait)
                    waited += wait
            except Exception as error:
                logger.info("An embedding request failed: %r", error)
                return Reply("failed", attempt, waited)
        return Reply("rate_limited", self.max_attempts, waited)


class Reply(NamedTuple):
    """What became of one request, or of one text in it."""

    status: str
    attempts: int = 0
    wait_seconds: int = 0
    numbers: np.ndarray | float = 0.0


@dataclass(frozen=True)
class FunctionEmbedder:
    """Calls a function once per text, such as the client of a hosted model, and never lets one text stop a job.

    Rate limits are retried. Any other error, or a reply that is not ``width`` finite numbers, gives the status
    ``failed`` and a vector of zeros. Empty and rate-limited texts get no vector.
    """

    function: Callable[[str], Sequence[float]]
    model_id: str
    width: int = DEFAULT_EMBEDDING_DIM
    retries: RetryPolicy = RetryPolicy()
    max_tasks: int | None = None
    texts_per_commit: int = 100_000
    texts_per_step: ClassVar[int] = 64

    def embed(self, texts: pa.Array) -> EmbeddingResult:
        return build_embedding_result(
            [
                self._call(text) if text else Reply("empty")
                for text in texts.to_pylist()
            ],
            self.width,
        )

    def request(self, text: str) -> Callable[[], Sequence[float]]:
        """The call that is made, and if need be repeated, for one text."""
        return partial(self.function, text)

    def _call(self, text: str) -> Reply:
        request = self.request(text)
        return self.retries.call(
            lambda: np.asarray_chkfinite(request(), float).reshape(self.width)
        )


@dataclass(frozen=True)
class BatchEmbedder:
    """Runs a model that takes many texts per call and is costly to load.

    ``load`` returns the model: a function from a list of texts to one row of ``width`` numbers each. It runs once in
    each Python worker, which then keeps the model for all later tasks. An error in it stops the job.

    A call gets at most ``batch_texts`` distinct texts, of similar length so that little is padded, and unless it has
    only one, at most ``batch_chars`` characters. Rate limits are retried. After any other error the halves of the batch
    are tried on their own, so only a text that fails alone is ``failed``, as is one whose numbers are not finite.
    """

    load: Callable[[], BatchModel]
    model_id: str
    width: int = DEFAULT_EMBEDDING_DIM
    batch_texts: int = 256
    batch_chars: int = 500_000
    retries: RetryPolicy = RetryPolicy()
    max_tasks: int | None = None
    texts_per_commit: int | None = None
    texts_per_step: ClassVar[int] = TEXTS_PER_BATCH
    _cache_key: uuid.UUID = field(
        default_factory=uuid.uuid4, init=False, repr=False, compare=False
    )

    def embed(self, texts: pa.Array) -> EmbeddingResult:
        given, replies = texts.to_pylist(), {}
        for batch in self._batches(sorted(dict.fromkeys(filter(None, given)), key=len)):
            replies.update(zip(batch, self._call(self._model(), batch), strict=True))
        return build_embedding_result(
            [replies[text] if text else Reply("empty") for text in given], self.width
        )

    def _model(self) -> BatchModel:
        # This module travels anew with every task, so the model is kept where ``predict_batch_udf`` keeps its own.
        if (model := ModelCache.get(self._cache_key)) is None:
            ModelCache.add(self._cache_key, model := self.load())
        return model

    def _batches(self, texts: Sequence[str]) -> Iterator[list[str]]:
        batch, chars = [], 0
        for text in texts:
            if batch and (
                len(batch) == self.batch_texts or chars + len(text) > self.batch_chars
            ):
                yield batch
                batch, chars = [], 0
            batch.append(text)
            chars += len(text)
        if batch:
            yield batch

    def _call(
        self, model: BatchModel, batch: list[str], attempts: int = 0, waited: int = 0
    ) -> list[Reply]:
        def request() -> np.ndarray:
            vectors = np.asarray(model(batch), float)
            if vectors.shape != (len(batch), self.width):
                raise ValueError(
                    f"Expected {len(batch)} vectors of width {self.width}, not {vectors.shape}"
                )
            return vectors

        reply = self.retries.call(request)
        effort = attempts + reply.attempts, waited + reply.wait_seconds
        if reply.status == "ok":
            usable = zip(reply.numbers, np.isfinite(reply.numbers).all(axis=1))
            return [
                Reply("ok", *effort, vector) if good else Reply("failed", *effort)
                for vector, good in usable
            ]
        if reply.status == "failed" and (half := len(batch) // 2):
            return self._call(model, batch[:half], *effort) + self._call(
                model, batch[half:], *effort
            )
        return [Reply(reply.status, *effort)] * len(batch)


def build_embedding_result(replies: Sequence[Reply], width: int) -> EmbeddingResult:
    vectors = np.zeros((len(replies), width))
    for row, reply in enumerate(replies):
        vectors[row] = reply.numbers
    owners, slots = np.nonzero(vectors)
    absent = pa.array(
        [reply.status not in ("ok", "failed") for reply in replies], pa.bool_()
    )
    return EmbeddingResult(
        pa.array([reply.status for reply in replies], pa.string()),
        pa.array([reply.attempts for reply in replies], pa.int32()),
        pa.array([reply.wait_seconds for reply in replies], pa.int32()),
        build_sparse_vectors(
            width,
            np.count_nonzero(vectors, axis=1),
            slots,
            vectors[owners, slots],
            absent,
        ),
    )
