"""Rank each country's events by cosine similarity between their embeddings and an interest embedding."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, size

from pressgauge.functions.numbers import safe_divide
from pressgauge.functions.vectors import length, sparse_dot, sparse_to_dense
from pressgauge.sources.sizing import MAX_BROADCAST_BYTES

EVENT_COLUMNS = ("globaleventid", "added_time", "sourceurl")
# Similarities are rounded to this many decimals for ranking, so floating-point noise does not break ties.
RANK_DECIMALS = 6


def rank_events_by_similarity(
    event_embeddings: DataFrame, interests: DataFrame, top_n: int
) -> DataFrame:
    """Return each country's ``top_n`` events by ``similarity``, with their ``interest_rank``. Ties go to the higher ID.

    Both inputs need ``country`` and a sparse ``embedding``, and ``interests`` should be materialized. An event's
    similarity is the maximum cosine similarity over its rows. Zero vectors score 0, and null embeddings are ignored.
    """
    embedding = col("embedding")
    interest_vectors = interests.filter(embedding.isNotNull()).select(
        "country",
        sparse_to_dense(embedding).alias("interest"),
        length(embedding["components"]).alias("interest_length"),
    )
    # Vectors are stored in sparse form, so file size would underestimate the broadcast size.
    if (
        8 * (interest_vectors.agg(F.sum(size("interest"))).first()[0] or 0)
        <= MAX_BROADCAST_BYTES
    ):
        interest_vectors = broadcast(interest_vectors)
    cosine = safe_divide(
        sparse_dot(embedding, col("interest")),
        length(embedding["components"]) * col("interest_length"),
    )
    scored = (
        event_embeddings.filter(embedding.isNotNull())
        .join(interest_vectors, "country")
        .select("country", *EVENT_COLUMNS, cosine.alias("cosine"))
    )
    event_scores = scored.groupBy("country", *EVENT_COLUMNS).agg(
        F.max("cosine").alias("similarity")
    )

    sort_order = F.round("similarity", RANK_DECIMALS).desc(), desc("globaleventid")
    rank = (
        row_number()
        .over(Window.partitionBy("country").orderBy(*sort_order))
        .alias("interest_rank")
    )
    return event_scores.select("country", rank, *EVENT_COLUMNS, "similarity").filter(
        col("interest_rank") <= top_n
    )
