"""Tests for job output persistence, cache reuse and reporting."""

import math
from dataclasses import replace
from datetime import timedelta

import pytest

from pressgauge.operators.quality import WriteChecks
from pressgauge.plans.features import tables
from pressgauge.plans.ingest import checks, loads
from pressgauge.plans.news.extracts import (
    enrich_country_news,
    extract_country_news,
    hourly_news_series,
)
from pressgauge.plans.news.stages import NewsStages
from pressgauge.plans.run import JobRun
from pressgauge.plans.scoring.saved_models import score_saved_trees
from pressgauge.plans.statements import build_query
from pressgauge.plans.vectors.saved import compact_vector_store
from pressgauge.settings import Settings
from pressgauge.sources.files import Folder
from pressgauge.sources.landing import LandingTable
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.made_up import (
    DAY,
    HOUR,
    NOON,
    make_bar,
    make_event,
    pairs,
    make_embedding_response,
)


@pytest.fixture
def settings(tmp_path):
    return Settings(store_dir=str(tmp_path))


@pytest.fixture
def stored(spark, settings):
    return lambda name: JobRun(spark, "", settings).table(name)


@pytest.fixture
def three_pairs(make_tables):
    """Create three pairs: one with a single labelled hour, one whose bar matches no news hour, and one without news."""
    return make_tables(
        news_events=[make_event(1), make_event(2, NOON + DAY)],
        price_bars=[
            make_bar("A", NOON, 10.0),
            make_bar("A", NOON + DAY, 11.0),
            make_bar("B", NOON + HOUR, 1.0),
        ],
        market_pairs=pairs(("ZA", "A"), ("ZA", "B"), ("ZB", "A")),
    )


def test_extract_is_reused_only_when_fresh_and_parameters_match(
    spark, three_pairs, settings
):
    def is_reused(**overrides):
        return (
            NewsStages(JobRun(spark, three_pairs, replace(settings, **overrides)))
            .extract()
            .reused
        )

    assert not is_reused()
    assert is_reused(as_of=settings.as_of + 5 * DAY)
    assert not is_reused(use_cache=False)
    assert not is_reused(lookback_hours=2161)
    assert not is_reused(pairs=(("ZA", "A"),))
    assert is_reused(pairs=(("ZB", "X"), ("ZA", "Y")))
    assert not is_reused(as_of=settings.as_of + 5 * DAY + timedelta(seconds=1))
    assert not is_reused()


def test_fresh_enriched_snapshot_is_reused_without_reading_sources(
    spark, three_pairs, settings
):
    initial_rows = collect_sorted_tuples(
        enrich_country_news(spark, three_pairs, settings)
    )
    for feed in ("news_events", "news_docs"):
        (three_pairs / f"{feed}.parquet").write_text(
            "deliberately corrupted for the test"
        )
    later_settings = replace(settings, as_of=settings.as_of + 7 * DAY)
    assert (
        collect_sorted_tuples(enrich_country_news(spark, three_pairs, later_settings))
        == initial_rows
    )
    assert tables.label_market_hours(spark, three_pairs, later_settings).count() == 1
    assert hourly_news_series(spark, three_pairs, later_settings).count() == 2


def test_empty_results_are_logged_and_not_stored(
    spark, make_tables, settings, tmp_path, caplog
):
    empty_dir = make_tables()
    assert enrich_country_news(spark, empty_dir, settings).isEmpty()
    assert tables.build_training_table(spark, empty_dir, settings).isEmpty()
    checks.validate_sources(spark, empty_dir, settings)
    for message in ("No news was found", "no training table", "price_bars is empty"):
        assert message in caplog.text
    assert not list(tmp_path.glob("snapshots/*/*/_commits"))
    assert not (tmp_path / "training_table").exists()


def test_unmatched_pairs_are_reported(spark, three_pairs, settings, stored):
    tables.load_bars_for_news(spark, three_pairs, settings)
    tables.label_market_hours(spark, three_pairs, settings)
    assert collect_sorted_tuples(stored("reports/pairs_without_bars").read()) == [
        ("ZB", "A", "no_news")
    ]
    assert collect_sorted_tuples(
        stored("reports/pairs_without_shared_hour").read()
    ) == [("ZA", "B"), ("ZB", "A")]


def test_stored_training_table_has_prices_and_one_hot_columns(
    spark, three_pairs, settings, stored
):
    tables.build_training_table(spark, three_pairs, settings)
    table = stored("training_table")
    assert table.notes["one_hot"] == ["day_of_week_4", "month_2", "hour_12"]
    assert collect_sorted_tuples(
        table.read().select("close_price", "hour_12", "trend_macd")
    ) == [(11.0, 1.0, None)]
    unusable_df = stored("reports/unusable_features").read().select("feature")
    assert collect_sorted_tuples(unusable_df) == [
        ("momentum_rsi",),
        ("trend_macd",),
        ("volume_adi",),
    ]


def test_scoring_reuses_stored_forecast_table_without_sources(
    spark, small_dir, make_tables, settings
):
    tables.build_forecast_table(spark, small_dir, settings)
    scores_df = score_saved_trees(
        spark, make_tables(), replace(settings, reuse_forecast_table=True)
    )
    assert_same_rows(
        scores_df.toArrow(), run_sql(build_query("score_saved_trees"), small_dir)
    )


def test_compaction_quarantines_rejected_responses_and_is_idempotent(
    spark, make_tables, settings, stored
):
    responses = [
        make_embedding_response(1, [1.0, 2.0]),
        make_embedding_response(1, [0.0], NOON + DAY),
        make_embedding_response(2, [1.0, 1.0]),
    ]
    data_dir = make_tables(news_events=[make_event(1)], event_vectors=responses)
    initial_rows = collect_sorted_tuples(
        compact_vector_store(spark, data_dir, settings).drop("replies")
    )
    assert collect_sorted_tuples(
        stored("reports/rejected_vectors").read().select("reason")
    ) == [("failed",), ("orphaned",)]
    rerun_settings = Settings(
        locations={"event_vectors": stored("event_vectors").folder.path}
    )
    assert (
        collect_sorted_tuples(
            compact_vector_store(spark, data_dir, rerun_settings).drop("replies")
        )
        == initial_rows
    )


def test_series_refresh_matches_full_rebuild_and_is_idempotent(
    spark, small_dir, settings
):
    loads.refresh_hourly_series(spark, small_dir, settings)
    rerun_df = loads.refresh_hourly_series(spark, small_dir, settings)
    assert collect_sorted_tuples(rerun_df.select("change").distinct()) == [("keep",)]
    table = JobRun(spark, small_dir, settings).table("hourly_measures")
    assert_same_rows(
        table.read().drop("fingerprint").toArrow(),
        run_sql(build_query("hourly_measures"), small_dir),
    )


def test_merge_resumes_from_first_unprocessed_load(spark, make_tables, settings):
    events = [
        make_event(1, sourceurl="u"),
        make_event(2, NOON + 40 * DAY, sourceurl="u"),
    ]
    for source_events in (events[:1], events, events):
        data_dir = make_tables(
            news_events=source_events, market_pairs=pairs(("ZA", "A"))
        )
        merged_df = loads.merge_latest_per_url(spark, data_dir, settings)
    assert collect_sorted_tuples(
        merged_df.select("globaleventid", "times_written")
    ) == [(2, 2)]


def test_upsert_handles_out_of_order_bars(spark, make_tables, settings):
    for bar in (
        make_bar("A", NOON, None, fetched_at=NOON + 40 * DAY),
        make_bar("A", NOON, 10.0),
    ):
        merged_df = loads.upsert_price_bars(
            spark, make_tables(price_bars=[bar]), settings
        )
    assert collect_sorted_tuples(
        merged_df.select("close_price", "fetched_at", "first_fetched_at")
    ) == [(None, NOON + 40 * DAY, NOON)]


def test_merge_matches_full_rebuild_after_correction_and_new_country(
    spark, make_tables, settings
):
    for countries, ingested_at in (
        (["ZA"], NOON),
        (["ZA"], NOON + HOUR),
        (["ZA", "ZB"], NOON + HOUR),
    ):
        events = [
            make_event(1, ingested_at=ingested_at),
            make_event(2, country="ZB", ingested_at=ingested_at),
        ]
        data_dir = make_tables(
            news_events=events,
            market_pairs=pairs(*((country, "A") for country in countries)),
        )
        merged_df = loads.merge_latest_per_url(spark, data_dir, settings).select(
            "country", "ingested_at"
        )
        assert collect_sorted_tuples(merged_df) == [
            (country, ingested_at) for country in countries
        ]


def test_reload_days_rewrites_requested_partition(spark, three_pairs, settings, stored):
    for days in ((), (NOON.date(),)):
        loads.land_news_sources(spark, three_pairs, replace(settings, reload_days=days))
    assert [path[-10:] for path in stored("landed/news_events").unused_folders()] == [
        "2024-02-01"
    ]


def test_landing_quality_checks_count_only_newly_written_rows(
    spark, make_tables, settings
):
    initial_events = [
        make_event(1, avgtone=math.nan, eventcode="01"),
        make_event(2, dateadded=20240230000000, sqldate=None, sourceurl=""),
    ]
    next_day_event = make_event(
        3, NOON + DAY, sqldate=2024, eventcode=" ", avgtone=None
    )
    common_counts = {"rows *": 2, "missing actor1name": 2, "missing actor2name": 2}
    initial_counts = {
        "missing avgtone": 1,
        "missing eventcode": 1,
        "missing sqldate": 1,
        "missing sourceurl": 1,
    }
    cases = [
        (initial_events, {**common_counts, **initial_counts, "bad_time dateadded": 1}),
        (
            [*initial_events, next_day_event, next_day_event],
            {**common_counts, "missing avgtone": 2, "bad_time sqldate": 2},
        ),
        ([*initial_events, next_day_event, next_day_event], {}),
    ]
    for events, expected in cases:
        actual = collect_sorted_tuples(
            loads.land_and_check_sources(
                spark, make_tables(news_events=events), settings
            )
        )
        assert (
            len(actual) == 21
            and {f"{check} {subject}": n for _, check, subject, n in actual if n}
            == expected
        )


def test_write_checks_aggregate_across_commits_without_extra_spark_jobs(
    spark, three_pairs, tmp_path
):
    feed = JobRun(spark, three_pairs, Settings()).source("news_events")
    write_checks = WriteChecks("news_events")
    sc = spark.sparkContext
    for job_group, observe in (
        ("plain", lambda df: df),
        ("checked", write_checks.watch),
    ):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        LandingTable(Folder(spark, f"{tmp_path}/{job_group}"), observe).land(
            feed, "dateadded", days_per_commit=1
        )
    findings = write_checks.findings()
    sc.setLocalProperty("spark.jobGroup.id", None)
    baseline_jobs, checked_jobs = (
        sc.statusTracker().getJobIdsForGroup(job_group)
        for job_group in ("plain", "checked")
    )
    assert len(baseline_jobs) == len(checked_jobs) > 0 and findings[0] == {
        "check_name": "rows",
        "subject": "*",
        "hits": 2,
    }


def test_hourly_series_from_either_snapshot_matches_reference_query(
    spark, small_dir, settings
):
    expected = run_sql(build_query("hourly_news_series"), small_dir)
    for store_snapshot in (extract_country_news, enrich_country_news):
        store_snapshot(spark, small_dir, settings)
        assert_same_rows(
            hourly_news_series(spark, small_dir, settings).toArrow(), expected
        )
