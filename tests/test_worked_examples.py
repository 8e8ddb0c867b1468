"""Test jobs on small synthetic datasets against hand-calculated expected values."""

from datetime import date, datetime, timedelta

import pytest

from pressgauge.columns import QUANTILE_COLUMNS
from pressgauge.operators.backtest import backtest
from pressgauge.operators.metrics import quantile_loss
from pressgauge.operators.series import Series
from pressgauge.plans.features.analysis import (
    news_between_bars,
    news_return_lag_correlation,
    pair_readiness,
    returns_by_news_band,
)
from pressgauge.plans.features.tables import calendar_one_hot, fit_feature_scaler
from pressgauge.plans.ingest.checks import late_arrival_report, validate_sources
from pressgauge.plans.news import entities, events, extracts
from pressgauge.plans.prices import bars, indicators
from pressgauge.plans.vectors import saved
from tests.compare import collect_sorted_tuples
from tests.made_up import (
    DAY,
    HOUR,
    NOON,
    make_bar,
    make_doc,
    make_event,
    make_local_bar,
    pairs,
    make_embedding_response,
    write_tables,
)

SECOND = timedelta(seconds=1)


@pytest.fixture(scope="module")
def one_day(small_dir, tmp_path_factory):
    """Write one day of test data.

    Event 2 supersedes event 1 for article u, which has two annotations. Article v has one annotation and w has none.
    """
    news_events = [
        make_event(1, sourceurl="u", quadclass=1, ingested_at=NOON - SECOND),
        make_event(
            2,
            NOON + HOUR,
            sourceurl="u",
            quadclass=4,
            avgtone=3.0,
            nummentions=10,
            actor1geo_countrycode="ZA",
        ),
        make_event(
            3,
            NOON + HOUR,
            sourceurl="v",
            quadclass=2,
            avgtone=-6.0,
            nummentions=1,
            ingested_at=NOON + 2 * HOUR,
        ),
        make_event(
            4,
            NOON + 2 * HOUR,
            sourceurl="w",
            quadclass=5,
            avgtone=None,
            nummentions=5,
            ingested_at=NOON + 2 * DAY,
        ),
    ]
    annotations = [
        make_doc(
            "a", "u", v2themes="TAX,1;SEA LEVEL,2;TAX,9", sourcecommonname="one.example"
        ),
        make_doc("b", "u", v2themes="TAX,4;", sourcecommonname="one.example"),
        make_doc("c", "v", v2themes="TAX,4", sourcecommonname="two.example"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("day"),
        small_dir,
        keep=False,
        news_events=[*news_events, news_events[2]],
        news_docs=annotations,
        market_pairs=pairs(("ZA", "A")),
        price_bars=[
            make_bar("A", NOON + HOUR, 17.0),
            make_bar("A", NOON + 3 * HOUR, 5.0),
            make_bar("A", NOON + DAY, None),
        ],
        event_vectors=[
            make_embedding_response(2, [0.5, 0.25]),
            make_embedding_response(3, [0.0, 0.0]),
            make_embedding_response(3, None, NOON - DAY),
        ],
    )


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (extracts.country_extract_funnel, "*", [("ZA", 4, 1, 0, 4, 3, 1, 1, 4)]),
        (
            entities.entity_mention_counts,
            "*",
            [("theme", "SEA_LEVEL", 1, 1, 1), ("theme", "TAX", 4, 3, 2)],
        ),
        (
            entities.top_entities_by_country,
            "week_start entity_rank name event_count",
            [(date(2024, 1, 29), 1, "TAX", 2), (date(2024, 1, 29), 2, "SEA_LEVEL", 1)],
        ),
        (
            entities.daily_theme_tone,
            "theme event_count event_share total_mentions avg_tone",
            [("SEA_LEVEL", 1, 1 / 3, 10, 3.0), ("TAX", 2, 2 / 3, 11, -1.5)],
        ),
        (
            events.hourly_event_class_mix,
            "hour(news_hour) material_cooperation unknown_class conflict_share",
            [(12, 0, 0, 0.0), (13, 1, 0, 0.5), (14, 0, 1, None)],
        ),
        (
            late_arrival_report,
            "source row_count ahead within_hour within_day later max_delay_seconds",
            [
                ("news_docs", 3, 0, 3, 0, 0, 0),
                ("news_events", 4, 1, 2, 0, 1, 46 * 3600),
            ],
        ),
        (
            news_between_bars,
            "hour(bar_time) event_count total_mentions avg_tone",
            [(12, 0, 0, None), (13, 0, 0, None), (15, 4, 26, 0.0)],
        ),
        (
            indicators.indicator_adi,
            "hour(bar_time) money_flow volume_adi",
            [(12, 0.0, -40.0), (13, 60.0, 60.0), (15, -100.0, -40.0)],
        ),
        (
            saved.attach_event_vectors,
            "globaleventid status vector_moment",
            [(2, "ok", 1.0), (3, "failed", None), (4, "missing", None)],
        ),
        (
            calendar_one_hot,
            "day_of_week hour flags",
            [(3, 13, "101010"), (3, 15, "101001"), (4, 12, "011100")],
        ),
        (
            saved.pending_event_vectors,
            "globaleventid earlier_tries batch_no",
            [(1, 0, 0), (3, 2, 0), (4, 0, 0)],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_output_for_single_day(spark, one_day, job, columns, expected):
    assert (
        collect_sorted_tuples(job(spark, one_day).selectExpr(*columns.split()))
        == expected
    )


def test_source_validation_counts(spark, one_day):
    check_counts = {
        row[1:3]: row[3]
        for row in collect_sorted_tuples(
            validate_sources(spark, one_day).filter("source = 'news_events'")
        )
    }
    expected = {
        ("rows", "*"): 5,
        ("copies", "*"): 1,
        ("missing", "avgtone"): 1,
        ("bad_time", "dateadded"): 0,
    }
    assert expected.items() <= check_counts.items()


def test_long_summary_matches_expected_text(spark, one_day):
    assert extracts.long_event_summaries(spark, one_day).filter(
        "globaleventid = 3"
    ).first().long_summary == (
        "On 2024-02-01 00:00:00, an event occurred with the following details. It has the CAMEO code unknown. "
        "The event is classified as Material Cooperation. The Goldstein scale value is 3.0, indicating a neutral to "
        "slightly impactful event. The average tone was -6.0, suggesting a very negative tone. The primary actors "
        "involved were unknown and unknown. This event was mentioned 1 times across 1 sources in 2 articles. "
        "Involved persons: None mentioned. Involved organizations: None mentioned. Locations: None mentioned. "
        "Themes associated: TAX."
    )


def test_lag_correlation_and_band_returns_when_tone_predicts_next_return(
    spark, make_tables
):
    # Returns are 1, -0.5, 1, -0.5 and 1, preceded by a tone of 6 for each gain and -6 for each loss.
    hourly_values = list(enumerate([(8.0, 6.0), (16.0, -6.0)] * 3))
    data_dir = make_tables(
        news_events=[
            make_event(n, NOON + n * HOUR, avgtone=tone, goldsteinscale=0.0)
            for n, (_, tone) in hourly_values
        ],
        price_bars=[
            make_bar("A", NOON + n * HOUR, close) for n, (close, _) in hourly_values
        ],
        market_pairs=pairs(("ZA", "A")),
    )
    by_lead_df = news_return_lag_correlation(spark, data_dir).filter(
        "measure = 'avg_tone' AND lead_rows < 4"
    )
    correlations_df = by_lead_df.selectExpr(
        "lead_rows", "observations", "round(correlation, 9)"
    )
    assert collect_sorted_tuples(correlations_df) == [
        (0, 5, -1),
        (1, 4, 1),
        (2, 3, -1),
        (3, 2, None),
    ]
    by_band_df = returns_by_news_band(spark, data_dir).select(
        "tone_band", "row_count", "mean_return", "up_share"
    )
    assert collect_sorted_tuples(by_band_df) == [
        ("a very negative tone", 2, -0.5, 0),
        ("a very positive tone", 2, 1, 1),
    ]


def test_timezone_conversion_handles_dst_transitions(spark, make_tables):
    dst_start_day = datetime(2024, 3, 31)
    nonexistent_time = datetime(2024, 3, 31, 2, 30)
    ambiguous_time = datetime(2024, 4, 7, 2, 30)
    local_times = [
        (nonexistent_time, "Europe/Berlin"),
        (ambiguous_time, "Australia/Sydney"),
        (datetime(2024, 2, 1, 9, 15), "Asia/Kolkata"),
    ]
    data_dir = make_tables(
        price_bars=[
            make_bar("A", dst_start_day, 1.0),
            make_bar("A", dst_start_day + HOUR, 1.0),
        ],
        intraday_bars=[make_local_bar(time, zone, 1.0) for time, zone in local_times],
    )
    exchange_time_df = bars.bars_in_exchange_time(spark, data_dir).select(
        "local_time", "utc_offset_minutes"
    )
    assert collect_sorted_tuples(exchange_time_df) == [
        (dst_start_day + HOUR, 60),
        (dst_start_day + 3 * HOUR, 120),
    ]
    utc_hours = [
        hour
        for (hour,) in collect_sorted_tuples(
            bars.intraday_bars_to_utc_hours(spark, data_dir).select("utc_hour")
        )
    ]
    assert utc_hours == [
        datetime(2024, 2, 1, 3),
        datetime(2024, 3, 31, 1),
        datetime(2024, 4, 6, 15),
    ]


def test_pinball_loss(spark):
    actuals_df = spark.sql("VALUES (4D), (0D), (-1D), (-3D) t(actual)")
    losses_df = quantile_loss(
        actuals_df.selectExpr(
            "actual", *(f"0D AS {name}" for name in QUANTILE_COLUMNS)
        ),
        "actual",
    )
    assert collect_sorted_tuples(losses_df.filter("level_percent = 10")) == [
        (10, 4, pytest.approx((0.1 * 4 + 0.9 * 4) / 4), 0.75)
    ]


@pytest.mark.parametrize("task_rows", [100, 1], ids=["whole", "pieces"])
def test_backtest_compounds_held_returns_and_equity_stays_zero_after_total_loss(
    spark, task_rows
):
    rows = [
        ("A", 1, 1, 0.1),
        ("A", 2, 0, -0.5),
        ("A", 3, 1, -0.2),
        ("B", 1, 1, -1.0),
        ("B", 2, 1, 9.0),
    ]
    signals_df = spark.createDataFrame(
        rows, "symbol string, bar_time int, prediction int, next_return double"
    )
    result_df = backtest(
        signals_df, Series.measure(signals_df, ["symbol"], ["bar_time"], task_rows)
    )
    assert collect_sorted_tuples(result_df) == [
        pytest.approx(("A", 3, 2, 2, -0.12, 0.2, -0.56, 0.6)),
        ("B", 2, 2, 1, -1, 1, -1, 1),
    ]


def test_hourly_centroid_shift(spark, make_tables):
    times = [NOON, NOON, NOON + 5 * HOUR, NOON + DAY, NOON + DAY]
    vectors = [[2.0, 0.0], [4.0, 8.0], [-4.0, 0.0], [1.0, 1.0], [-1.0, -1.0]]
    data_dir = make_tables(
        news_events=[make_event(event_id, time) for event_id, time in enumerate(times)],
        event_vectors=[
            make_embedding_response(event_id, vector)
            for event_id, vector in enumerate(vectors)
        ],
    )
    result_df = saved.hourly_centroid_shift(spark, data_dir).select(
        "news_hour", "previous_hour", "centroid_norm", "shift"
    )
    assert collect_sorted_tuples(result_df) == [
        (NOON, None, 5, None),
        (times[2], NOON, 4, 1.6),
        (times[3], times[2], 0, None),
    ]


def test_pair_readiness_reports_each_status(spark, make_tables):
    hours_by_symbol = {
        "READY": (0, 1, 3),
        "FEW": (0, 1, 2),
        "APART": (2,),
        "LATE": (4,),
    }
    data_dir = make_tables(
        news_events=[make_event(hour, NOON + hour * HOUR) for hour in (0, 1, 3)],
        price_bars=[
            make_bar(symbol, NOON + hour * HOUR, 10.0)
            for symbol, hours in hours_by_symbol.items()
            for hour in hours
        ],
        market_pairs=pairs(
            *(("ZA", symbol) for symbol in hours_by_symbol), ("ZB", "READY")
        ),
    )
    assert collect_sorted_tuples(
        pair_readiness(spark, data_dir).select(
            "status", "bar_count", "joined_rows", "sample_rows"
        )
    ) == [
        ("no_bars", 0, 0, 0),
        ("no_news", 0, 0, 0),
        ("no_shared_hour", 1, 0, 0),
        ("ready", 3, 3, 2),
        ("too_few", 3, 2, 1),
    ]


def test_scaler_handles_partially_null_constant_and_all_null_features(
    spark, make_tables
):
    tones = [9.0, 1.0, None, 3.0]
    data_dir = make_tables(
        news_events=[
            make_event(n, NOON + n * HOUR, avgtone=tone, goldsteinscale=None)
            for n, tone in enumerate(tones)
        ],
        price_bars=[make_bar("A", NOON + n * HOUR, 10.0) for n in range(4)],
        market_pairs=pairs(("ZA", "A")),
    )
    stats_by_feature = {
        row[2]: row[3:]
        for row in collect_sorted_tuples(fit_feature_scaler(spark, data_dir))
    }
    assert stats_by_feature["avg_tone"] == (
        3,
        1,
        True,
        2,
        pytest.approx((2 / 3) ** 0.5),
    )
    assert (stats_by_feature["event_count"], stats_by_feature["avg_goldstein"]) == (
        (3, 0, True, 1, 0),
        (3, 3, False, None, None),
    )
