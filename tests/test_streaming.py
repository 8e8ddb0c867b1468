"""Tests that streaming jobs match batch results across incremental loads and failures between commit and checkpoint."""

import shutil
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pressgauge.plans.features.tables import build_forecast_table
from pressgauge.plans.ingest.loads import land_news_sources
from pressgauge.plans.run import JobRun
from pressgauge.plans.statements import build_query
from pressgauge.settings import Settings
from pressgauge.sources import merging
from pressgauge.sources.tables import Table
from pressgauge.streaming import matching, news, prices
from pressgauge.streaming.feeds import ARRIVAL_TIME_COLUMNS, STATE_STORE_DEFAULTS
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.made_up import DAY, HOUR, NOON, make_bar, make_doc, make_event, pairs

ORDER_INDEPENDENT_JOBS = [
    news.stream_hourly_rollup,
    news.stream_latest_per_url,
    matching.stream_match_documents,
    news.stream_hourly_news_series,
    news.stream_embed_summaries,
    prices.stream_bar_indicators,
    prices.stream_score_market_hours,
]


@pytest.fixture
def live_dir(awkward_dir, tmp_path):
    """Create a data directory with the static tables and an empty input directory for each feed."""
    data_dir = tmp_path / "live"
    shutil.copytree(
        awkward_dir,
        data_dir,
        ignore=shutil.ignore_patterns(*(f"{feed}.*" for feed in ARRIVAL_TIME_COLUMNS)),
    )
    for feed in ARRIVAL_TIME_COLUMNS:
        (data_dir / f"{feed}.parquet").mkdir()
    return data_dir


@pytest.fixture
def run_with_a_stop(spark, live_dir, tmp_path, monkeypatch):
    """Return a runner that fails a job after a micro-batch commits but before it is checkpointed, then restarts it."""
    settings = Settings(store_dir=str(tmp_path / "store"), live=True)
    original_commit = Table.commit

    def commit_then_fail(table, *args, **kwargs):
        result = original_commit(table, *args, **kwargs)
        if table.folder.path.endswith(("scoring_scaler", "trading_days")):
            return result
        raise InterruptedError

    def run_with_restart(job):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "commit", commit_then_fail)
            job(spark, live_dir, settings)
        return job(spark, live_dir, settings)

    return run_with_restart


def test_source_directory_is_streamed_in_place(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/news_events.parquet").repartition(6).write.parquet(
        f"{tmp_path}/events"
    )
    settings = Settings(
        store_dir=f"{tmp_path}/store", locations={"news_events": f"{tmp_path}/events"}
    )
    result_df = news.stream_latest_per_url(spark, small_dir, settings)
    assert_same_rows(
        result_df.toArrow(), run_sql(build_query("stream_latest_per_url"), small_dir)
    )
    assert (
        JobRun(spark, small_dir, settings).table("live/latest_per_url").manifest.number
        == 3
    )
    assert not (tmp_path / "store/replays").exists()
    assert (
        "RocksDB"
        in (tmp_path / "store/checkpoints/latest_per_url/offsets/0").read_text()
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_DEFAULTS)


def test_out_of_order_files_do_not_drop_matches(spark, small_dir, tmp_path):
    locations = {feed: f"{tmp_path}/{feed}" for feed in ("news_events", "news_docs")}
    for feed, path in locations.items():
        spark.read.parquet(f"{small_dir}/{feed}.parquet").repartition(6).write.parquet(
            path
        )
    result_df = matching.stream_match_documents(
        spark, small_dir, Settings(locations=locations)
    )
    assert_same_rows(
        result_df.toArrow(), run_sql(build_query("stream_match_documents"), small_dir)
    )


def test_superseded_event_leaves_no_rounding_error_or_empty_hour(spark, make_tables):
    superseded = [
        make_event(2, avgtone=1e11 + 0.3, sourceurl="big"),
        make_event(3, NOON + HOUR, avgtone=1e300, sourceurl="huge"),
    ]
    replacements = [
        make_event(4 + day, NOON + (day + 1) * DAY, sourceurl=url)
        for day, url in enumerate(["big", "huge"] * 3)
    ]
    data_dir = make_tables(
        news_events=[
            make_event(1, avgtone=0.1, sourceurl="stays"),
            *superseded,
            *replacements,
        ],
        news_docs=[make_doc(str(day), "stays", NOON + day * DAY) for day in range(2)],
        market_pairs=pairs(("ZA", "A")),
    )
    first_day_df = news.stream_hourly_news_series(spark, data_dir).filter(
        "day(news_hour) = 1"
    )
    assert collect_sorted_tuples(
        first_day_df.select("news_hour", "avg_tone", "event_count")
    ) == [(NOON, 0.1, 2)]


def test_matching_handles_months_of_feed_lag_and_skewed_urls(
    awkward_dir, live_dir, run_with_a_stop, monkeypatch
):
    monkeypatch.setattr(
        matching, "matches_of_batch", partial(matching.matches_of_batch, slice_rows=5)
    )
    shutil.copy(
        awkward_dir / "news_events.parquet",
        live_dir / "news_events.parquet/all.parquet",
    )
    docs = pq.read_table(awkward_dir / "news_docs.parquet").sort_by("ingested_at")
    for batch_index, batch in enumerate(
        [docs.slice(0, 1000), docs.slice(1000, 1000), docs.slice(2000)]
    ):
        pq.write_table(batch, live_dir / f"news_docs.parquet/{batch_index}.parquet")
        result_df = run_with_a_stop(matching.stream_match_documents)
    assert_same_rows(
        result_df.toArrow(), run_sql(build_query("stream_match_documents"), awkward_dir)
    )


def test_stream_picks_up_files_added_to_single_file_directory(
    spark, make_tables, tmp_path
):
    (input_dir := tmp_path / "events").mkdir()
    settings = Settings(
        store_dir=f"{tmp_path}/store", locations={"news_events": str(input_dir)}
    )
    for num_files in range(1, 5):
        data_dir = make_tables(
            news_events=[
                make_event(num_files),
                make_event(10 + num_files, NOON + num_files * HOUR, sourceurl="live"),
            ]
        )
        shutil.copy(
            data_dir / "news_events.parquet", input_dir / f"{num_files}.parquet"
        )
        result_df = news.stream_latest_per_url(spark, data_dir, settings)
        assert {row[0] for row in collect_sorted_tuples(result_df)} == {
            *range(1, num_files + 1),
            10 + num_files,
        }


def test_stream_picks_up_new_landing_table_rows_without_double_counting(
    spark, make_tables, tmp_path
):
    settings = Settings(store_dir=str(tmp_path))
    stream_settings = replace(
        settings, locations={"news_docs": f"{tmp_path}/landed/news_docs"}
    )
    events = [make_event(1, sourceurl="u"), make_event(2, NOON + DAY)]
    docs = [make_doc("a", "u"), make_doc("a", "u"), make_doc("b", "u", NOON + DAY)]
    for num_rows, expected in ((1, [(NOON, 1)]), (3, [(NOON, 3), (NOON + DAY, 1)])):
        data_dir = make_tables(
            news_events=events[:num_rows],
            news_docs=docs[:num_rows],
            market_pairs=pairs(("ZA", "A")),
        )
        land_news_sources(spark, data_dir, settings)
        result_df = news.stream_hourly_news_series(spark, data_dir, stream_settings)
        assert (
            collect_sorted_tuples(result_df.select("news_hour", "event_count"))
            == expected
        )


def test_bar_batch_reads_only_current_and_previous_trading_day(
    spark, make_tables, live_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "PART_BYTES", 1)
    monkeypatch.setattr(merging, "MAX_PARTS", 64)
    settings = Settings(store_dir=f"{tmp_path}/store", live=True)
    history = [make_bar("A", NOON + day * DAY, 9.0 + day) for day in range(3)]
    latest_bar = make_bar("A", NOON + 30 * DAY, 5.0)
    shutil.copy(
        make_tables(price_bars=history) / "price_bars.parquet",
        live_dir / "price_bars.parquet/0.parquet",
    )
    prices.stream_bar_indicators(spark, live_dir, settings)

    older_files = {
        file: file.read_bytes()
        for file in sorted(tmp_path.glob("store/live/indicators/*/*/*.parquet"))[:2]
    }
    for file, content in older_files.items():
        file.write_bytes(
            bytes(len(content))
        )  # Corrupt the file so that any attempt to read it fails.
    shutil.copy(
        make_tables(price_bars=[latest_bar]) / "price_bars.parquet",
        live_dir / "price_bars.parquet/1.parquet",
    )
    result_df = prices.stream_bar_indicators(spark, live_dir, settings)
    for file, content in older_files.items():
        file.write_bytes(content)
    expected = run_sql(
        build_query("stream_bar_indicators"),
        make_tables(price_bars=[*history, latest_bar]),
    )
    assert len(older_files) == 2
    assert_same_rows(result_df.toArrow(), expected)


def test_rows_from_earlier_batches_never_share_a_join_key(spark):
    id_exprs = (
        "IF(id % 2 = 0, id, NULL) AS globaleventid",
        "IF(id % 2 = 1, string(id), NULL) AS gkgrecordid",
    )
    constant_exprs = (
        "'u' AS sourceurl",
        "timestamp_ntz'2024-02-01' AS ingested_at",
        "'' AS sourcecommonname",
        "'' AS v2themes",
    )
    result_df = matching.matches_of_batch(
        spark.range(4).selectExpr(*id_exprs, *constant_exprs, "id DIV 2 AS batch_no"),
        number=1,
    )
    assert collect_sorted_tuples(result_df.select("globaleventid", "gkgrecordid")) == [
        (0, "3"),
        (2, "1"),
        (2, "3"),
    ]
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    join_line = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "new_event" in join_line and "batch_no" not in join_line


def test_scoring_stream_keeps_initial_scaler_after_forecast_table_rebuild(
    spark, small_dir, tmp_path
):
    settings = Settings(store_dir=f"{tmp_path}/store")
    bars = pq.read_table(small_dir / "price_bars.parquet")
    (input_dir := tmp_path / "bars").mkdir()
    for batch_index, batch in enumerate([bars.slice(0, 50), bars.slice(50)]):
        settings = replace(settings, as_of=settings.as_of + batch_index * 14 * DAY)
        build_forecast_table(spark, small_dir, settings)
        pq.write_table(batch, input_dir / f"{batch_index}.parquet")
        stream_settings = replace(
            settings, live=True, locations={"price_bars": str(input_dir)}
        )
        result_df = prices.stream_score_market_hours(spark, small_dir, stream_settings)
    assert_same_rows(
        result_df.toArrow(),
        run_sql(build_query("stream_score_market_hours"), small_dir),
    )


def test_stream_fails_when_processed_row_is_modified(spark, make_tables, tmp_path):
    settings = Settings(store_dir=str(tmp_path))
    news.stream_latest_per_url(
        spark, make_tables(news_events=[make_event(1, nummentions=5)]), settings
    )
    with pytest.raises(ValueError, match="2024-02-01 were changed or removed"):
        news.stream_latest_per_url(
            spark, make_tables(news_events=[make_event(1, nummentions=2)]), settings
        )


def test_deduplicates_within_and_across_batches_with_one_batch_shuffle(spark, capsys):
    rows = [
        (1, None, None),
        (2, None, None),
        (None, "1", "TAX"),
        (None, "2", "WAR"),
        (None, "", "AID"),
    ]
    batch_df = spark.createDataFrame(
        2 * rows, "globaleventid long, gkgrecordid string, v2themes string"
    )
    seen_df = spark.sql(
        "VALUES (1L, NULL), (NULL, '2') t(globaleventid, gkgrecordid)"
    ).hint("merge")
    deduplicated_df = matching._deduplicate_arrivals(batch_df, seen_df)
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert collect_sorted_tuples(deduplicated_df) == sorted(
        [rows[1], rows[2], rows[4]], key=repr
    )
