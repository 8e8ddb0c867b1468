"""Distinguish model outages from rejected texts, so that an outage costs a few calls instead of one per text."""

from collections.abc import Callable

import pyarrow as pa

from pressgauge.models.embedders import (
    Embedder,
    EmbeddingResult,
    Reply,
    build_embedding_result,
)

# After this many consecutive failures, run a health check with a probe text that any working model accepts.
MAX_FAILURES = 64
PROBE = "The markets were calm today."


class ModelUnavailableError(RuntimeError):
    """The embedding model is unavailable, for example because of an invalid API key, exhausted quota or outage."""


class CircuitBreaker:
    """An embedder wrapper that trips after ``MAX_FAILURES`` consecutive failed texts and a failed health check.

    On tripping, it calls ``on_outage`` and marks all subsequent texts ``unavailable`` without calling the wrapped
    embedder. Each task has its own copy.
    """

    def __init__(self, embedder: Embedder, on_outage: Callable[[], object]):
        self.model_id = embedder.model_id
        self.max_tasks = embedder.max_tasks
        self.texts_per_step = embedder.texts_per_step
        self.texts_per_commit = embedder.texts_per_commit
        self._embedder = embedder
        self._on_outage = on_outage
        self._failures, self._is_down = 0, False

    def embed(self, texts: pa.Array) -> EmbeddingResult:
        if self._is_down:
            return build_embedding_result([Reply("unavailable")] * len(texts), width=0)
        result = self._embedder.embed(texts)
        for status in result.status.to_pylist():
            self._failures = (
                0 if status == "ok" else self._failures + (status != "empty")
            )
        if self._failures >= MAX_FAILURES:
            self._failures, self._is_down = (
                0,
                self._embedder.embed(pa.array([PROBE])).status[0].as_py() != "ok",
            )
            if self._is_down:
                self._on_outage()
        return result
