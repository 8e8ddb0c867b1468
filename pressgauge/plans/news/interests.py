"""Semantic search for news relevant to a user's interest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from pressgauge.operators.relevance import EVENT_COLUMNS, rank_events_by_similarity
from pressgauge.plans.news.stages import NewsStages, get_embedding_store
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize


def rank_news_by_interest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Returns the ``top_events`` events per country whose summaries are most similar to the user's ``interest``.

    Interests and summaries share an embedder and vector store, so a new interest only requires embedding its own text.
    Texts that the model rejects are excluded from the ranking and listed in ``reports/texts_without_vector``.
    """
    run = JobRun(spark, data_dir, settings)
    store = get_embedding_store(run)
    summaries = materialize(
        NewsStages(run).summaries().select("country", *EVENT_COLUMNS, "combined")
    )
    embedded_summaries = store.with_embeddings(summaries, "combined")
    interest_text = replace(lit(settings.interest), lit("{country}"), col("country"))
    interests = materialize(
        store.with_embeddings(
            run.countries.withColumn("combined", interest_text), "combined"
        )
    )

    texts = embedded_summaries.select("combined", "embedding").union(
        interests.select("combined", "embedding")
    )
    rejected = (
        texts.filter("embedding IS NULL").selectExpr("combined AS text").distinct()
    )
    run.report("texts_without_vector", rejected, "texts could not be embedded")
    return rank_events_by_similarity(embedded_summaries, interests, settings.top_events)
