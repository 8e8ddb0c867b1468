"""Tests that tiled joins build snapshots without shuffling wide rows. All news data is synthetic."""

from dataclasses import replace

import pytest

from pressgauge.operators import news
from pressgauge.plans.news.stages import NewsStages
from pressgauge.plans.run import JobRun
from pressgauge.settings import Settings
from pressgauge.sources import buckets, tiles
from pressgauge.sources.snapshots import SnapshotStore
from tests.compare import sum_plan_metric, collect_sorted_tuples
from tests.made_up import HOUR, NOON, make_doc, make_event, pairs

HOT_URL = "https://made-up.example/hot"


@pytest.fixture
def stages(spark, make_tables, tmp_path):
    """Yield news stages over data with one skewed URL in both feeds, many null URLs and some duplicate rows."""
    urls = (
        [HOT_URL] * 12
        + [None] * 8
        + [f"https://made-up.example/{i // 2}" for i in range(20)]
    )
    events = [
        make_event(
            i,
            NOON + i % 3 * HOUR,
            sourceurl=url,
            actor1geo_countrycode="ZB" if i % 4 else "ZA",
        )
        for i, url in enumerate(urls)
    ]
    docs = [
        make_doc(str(i), url, v2persons=f"Person {i % 5},1")
        for i, url in enumerate(urls[:31])
    ]
    market_pairs = pairs(("ZA", "A"), ("ZB", "A"))
    data_dir = make_tables(
        news_events=events + events[::7],
        news_docs=docs + docs[::5],
        market_pairs=market_pairs,
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield NewsStages(JobRun(spark, data_dir, Settings(store_dir=str(tmp_path))))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("unshuffled_buckets", [tiles.MAX_UNSHUFFLED_BUCKETS, 0])
def test_tiled_extract_matches_plain_join(stages, monkeypatch, unshuffled_buckets):
    monkeypatch.setattr(tiles, "MAX_UNSHUFFLED_BUCKETS", unshuffled_buckets)
    with tiles.tiled_join_scope(stages.run.spark):
        events_df = stages.run.news("news_events", stages.lookback)
        extract_df = news.build_tiled_extract(
            events_df,
            stages.run.countries,
            stages.annotations(),
            buckets=5,
            slice_rows=4,
        )
        assert collect_sorted_tuples(
            extract_df.drop(tiles.TILE_COLUMN)
        ) == collect_sorted_tuples(stages.joined())
        assert (
            extract_df.filter(extract_df.sourceurl == HOT_URL)
            .select(tiles.TILE_COLUMN)
            .distinct()
            .count()
            > 1
        )
    assert all(
        stages.run.spark.conf.get(name, None) is None for name in tiles.JOIN_SETTINGS
    )


@pytest.mark.parametrize("store_buckets", [1, 1024])
def test_snapshots_do_not_shuffle_wide_rows(stages, monkeypatch, store_buckets):
    monkeypatch.setattr(buckets, "MIN_BUCKETS", store_buckets)
    original_save = SnapshotStore.save
    shuffle_counts = []

    def save_with_metrics(store, df, *args):
        assert df.toArrow().num_rows
        shuffle_counts.append(
            [
                sum_plan_metric(df, "Exchange", "shuffleRecordsWritten", column)
                for column in ("actor1name", "gcam")
            ]
        )
        return original_save(store, df, *args)

    monkeypatch.setattr(SnapshotStore, "save", save_with_metrics)
    stages.extract()
    stages.enriched()
    assert shuffle_counts == [[0, 0], [0, 0]]


def test_enrichment_matches_for_tiled_and_untiled_extracts(stages):
    run = stages.run
    uncached_stages = NewsStages(
        JobRun(run.spark, run.data_dir, replace(run.settings, use_cache=False))
    )
    enriched_df = stages.enriched().rows
    assert enriched_df.filter("embedding IS NULL").isEmpty()
    assert collect_sorted_tuples(enriched_df) == collect_sorted_tuples(
        uncached_stages.enriched().rows
    )
