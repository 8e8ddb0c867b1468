"""Streaming jobs for the price bar feed, in which any historical bar may arrive late or be corrected."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)

from pressgauge.columns import (
    BAR_KEY,
    FEATURE_COLUMNS,
    INDICATOR_COLUMNS,
    PAIR_BAR_KEY,
    PRICE_COLUMNS,
    OHLCV_COLUMNS,
)
from pressgauge.functions.numbers import finite_or_null_columns
from pressgauge.functions.times import time_literal
from pressgauge.models.trees import load_ensembles, score_ensembles
from pressgauge.operators import market
from pressgauge.operators.bars import get_latest_bars
from pressgauge.operators.indicators import (
    EMA_COLUMNS,
    money_flow_volume,
    with_momentum,
    with_returns,
)
from pressgauge.operators.keys import get_latest_records
from pressgauge.operators.metrics import with_prediction
from pressgauge.operators.scaling import apply_scaler
from pressgauge.operators.series import RunningSum, Series
from pressgauge.operators.splits import IS_TRAIN
from pressgauge.plans.features.basis import FORECAST_SCALER, align_lookback_to_basis
from pressgauge.plans.features.stages import build_forecast_rows, fit_and_save_scaler
from pressgauge.plans.news.stages import get_hourly_news
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize
from pressgauge.sources.merging import KeyedTable, Layout
from pressgauge.sources.sizing import MAX_KEY_LIST_BYTES, broadcast_if_small
from pressgauge.sources.tables import Table
from pressgauge.streaming.feeds import process_available_batches, read_feed_stream

DOWNLOAD_COLUMNS = (*BAR_KEY, *OHLCV_COLUMNS, "fetched_at")
# All the state needed to resume the indicator calculations.
INDICATOR_STATE_COLUMNS = ("known_close", "volume_adi", *EMA_COLUMNS)


def stream_bar_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each symbol's returns, ADI, RSI and MACD as new, late or corrected bars arrive.

    A micro-batch recomputes a symbol only from its earliest changed bar onward, resuming from the preceding stored row.
    A small table of each symbol's trading days determines which date partitions must be read.
    """
    run = JobRun(spark, data_dir, settings)
    table = run.keyed_table("live/indicators", BAR_KEY, Layout.by_day("bar_time"))
    calendar_table = run.keyed_table(
        "live/trading_days", ["symbol"], Layout.by_hash("symbol")
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        bars = materialize(
            _get_bars_to_recompute(
                batch_df,
                table,
                _update_symbol_calendar(batch_df, calendar_table, number),
            ),
            spark,
        )
        series = Series.measure(bars, ["symbol"], ["bar_time"], settings.task_rows)
        table.upsert(
            series.route(bars, _compute_incremental_indicators), batch_id=number
        )

    process_available_batches(
        run, "indicators", _read_bar_stream(run), "append", process_batch
    )
    return table.read().select(*BAR_KEY, "bar_return", *INDICATOR_COLUMNS)


def stream_score_market_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each pair's next price direction with the stored boosted model as test-period bars arrive.

    The scaler, the start of the indicator history and the test period are taken from the forecast table when the
    stream first starts, and never change. A late or corrected bar updates its symbol's predictions and deletes any
    that it invalidates.
    """
    run = JobRun(spark, data_dir, settings)
    scaler_table = _get_scaler_table(run)
    run, scaler_df = align_lookback_to_basis(run, scaler_table), scaler_table.read()
    bars_table = run.keyed_table(
        "live/scoring_downloads", [*BAR_KEY, "fetched_at"], Layout.by_hash("symbol")
    )
    table = run.keyed_table("live/predictions", PAIR_BAR_KEY, Layout.by_hash("symbol"))
    models = load_ensembles(
        run.source("saved_trees").filter("family = 'boosted'"), FEATURE_COLUMNS
    )
    hourly_news_df = get_hourly_news(run)
    in_test_period = col("bar_time") >= time_literal(
        datetime.fromisoformat(scaler_table.notes["cut_time"])
    )

    def build_features(downloads_df: DataFrame, series: Series) -> DataFrame:
        return market.with_indicators(
            market.filter_labelled(
                market.join_bars_with_hourly_news(
                    downloads_df, run.pairs, hourly_news_df, series
                )
            ),
            series,
        )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        changed_symbols_df = bars_table.upsert(
            get_latest_bars(batch_df), batch_id=number
        ).select("symbol")
        # Skip symbols with no bar in the test period yet, since they have nothing to predict.
        symbols_df = materialize(
            bars_table.read(matching=changed_symbols_df)
            .filter(in_test_period)
            .select("symbol")
            .distinct()
        )
        if table.exists() and symbols_df.isEmpty():
            return
        downloads_df = bars_table.read(matching=symbols_df)
        series = market.pair_series(downloads_df, run.pairs, settings.task_rows)
        scaled_df = apply_scaler(
            series.route(downloads_df, build_features).filter(in_test_period),
            scaler_df,
            unusable=0.0,
        )
        scores_df = score_ensembles(
            scaled_df, models, FEATURE_COLUMNS, PAIR_BAR_KEY
        ).select(*PAIR_BAR_KEY, "probability")
        if table.exists():
            scores_df = _diff_scores(scores_df, table.read(matching=symbols_df))
        table.upsert(
            with_prediction(scores_df),
            delete_if=col("probability").isNull(),
            batch_id=number,
        )

    process_available_batches(
        run,
        "predictions",
        _read_bar_stream(run).filter(run.near_news()),
        "append",
        process_batch,
    )
    return table.read()


def _read_bar_stream(run: JobRun) -> DataFrame:
    return (
        read_feed_stream(run, "price_bars")
        .select(*DOWNLOAD_COLUMNS)
        .withColumns(finite_or_null_columns(*PRICE_COLUMNS))
    )


def _get_scaler_table(run: JobRun) -> Table:
    """Return the stream's snapshot of the forecast scaler, fitting the scaler first if it is not in the store."""
    scaler_table = run.table("live/scoring_scaler")
    if not scaler_table.exists():
        if not run.table(FORECAST_SCALER).exists():
            fit_and_save_scaler(
                run, FORECAST_SCALER, build_forecast_rows(run).filter(IS_TRAIN)
            )
        forecast_scaler_table = run.table(FORECAST_SCALER)
        scaler_table.replace(
            forecast_scaler_table.read(), **forecast_scaler_table.notes
        )
    return scaler_table


def _update_symbol_calendar(
    downloads_df: DataFrame, calendar_table: KeyedTable, number: int
) -> DataFrame:
    """Upsert and return the ``first_change`` and all trading ``days`` of each symbol in the batch."""
    trading_days = collect_set(col("bar_time").cast("date")).alias("days")
    changes_df = downloads_df.groupBy("symbol").agg(
        F.min("bar_time").alias("first_change"), trading_days
    )
    if calendar_table.exists():
        changes_df = calendar_table.with_stored(changes_df)
        changes_df = changes_df.withColumn(
            "days", array_union("days", coalesce("stored.days", array()))
        ).drop("stored")
    return calendar_table.upsert(changes_df, batch_id=number)


def _get_bars_to_recompute(
    downloads_df: DataFrame, table: KeyedTable, changes_df: DataFrame
) -> DataFrame:
    """Return the latest version of each symbol's bars from its earliest change onward, plus the preceding stored bar.

    Only that seed bar has a non-null ``state``, from which the indicators resume.
    """
    if not table.exists():
        null_state = lit(None).cast(
            f"struct<{', '.join(f'{name}: double' for name in INDICATOR_STATE_COLUMNS)}>"
        )
        return get_latest_bars(downloads_df).withColumn("state", null_state)

    first_change_day = col("first_change").cast("date")
    seed_day = coalesce(
        array_max(F.filter("days", lambda day: day < first_change_day)),
        first_change_day,
    ).alias("opening")
    trading_days_df = changes_df.select(seed_day, "days").select(
        "opening", explode("days").alias("bar_time")
    )
    first_changes_df = broadcast_if_small(changes_df.drop("days"), MAX_KEY_LIST_BYTES)
    recomputed_bar_time = when(
        col("bar_time") >= col("first_change"), col("bar_time")
    ).alias("revised")
    stored_df = table.read_parts(
        like=trading_days_df.filter("bar_time >= opening")
    ).join(first_changes_df, "symbol")
    stored_df = stored_df.select(
        *DOWNLOAD_COLUMNS, *INDICATOR_STATE_COLUMNS, recomputed_bar_time
    )
    candidates_df = stored_df.unionByName(
        downloads_df.withColumn("revised", col("bar_time")), allowMissingColumns=True
    )
    # A symbol's bars before its first change share a null key, so deduplication keeps only the latest of them.
    bars = get_latest_records(
        candidates_df, ["symbol", "revised"], "bar_time", "fetched_at"
    )
    return bars.select(
        *DOWNLOAD_COLUMNS,
        when(col("revised").isNull(), struct(*INDICATOR_STATE_COLUMNS)).alias("state"),
    )


def _compute_incremental_indicators(bars: DataFrame, series: Series) -> DataFrame:
    """Compute the indicator rows to upsert for the bars returned by :func:`_get_bars_to_recompute`."""
    bars = series.cluster(bars).withColumn(
        "close_price", coalesce("state.known_close", "close_price")
    )
    running_adi = RunningSum(coalesce("state.volume_adi", money_flow_volume()))
    indicators_df = with_momentum(
        with_returns(bars, series, volume_adi=running_adi), series, resume_from="state"
    )
    output_columns = (
        *DOWNLOAD_COLUMNS,
        "bar_return",
        "momentum_rsi",
        "trend_macd",
        *INDICATOR_STATE_COLUMNS,
    )
    return indicators_df.filter("state IS NULL").select(*output_columns)


def _diff_scores(scores_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new and changed scores, plus a null score as a delete marker for each stored row that is no longer scored."""
    joined_df = scores_df.join(
        stored.select(*PAIR_BAR_KEY, col("probability").alias("stored")),
        list(PAIR_BAR_KEY),
        "full",
    )
    return joined_df.filter(~col("probability").eqNullSafe(col("stored"))).drop(
        "stored"
    )
