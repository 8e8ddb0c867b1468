"""Jobs that score, evaluate and explain the saved tree models and neural networks on the forecast table."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.columns import FEATURE_COLUMNS, PAIR_KEY, PAIR_BAR_KEY
from pressgauge.models import network, trees
from pressgauge.operators import metrics
from pressgauge.operators.backtest import backtest
from pressgauge.operators.series import Series
from pressgauge.operators.splits import IS_TEST
from pressgauge.plans.features.stages import SCORED_ROW_COLUMNS, build_forecast_view
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings


def score_saved_trees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the forecast table with each saved tree model and write the results to ``tree_scores``."""
    run = JobRun(spark, data_dir, settings)
    return run.write("tree_scores", metrics.with_prediction(_score_tree_models(run)))


def score_saved_networks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the forecast table with each saved network and write the results to ``network_scores``."""
    run = JobRun(spark, data_dir, settings)
    networks = network.load_networks(run.source("saved_networks"), FEATURE_COLUMNS)
    scores_df = network.score_networks(
        build_forecast_view(run), networks, FEATURE_COLUMNS, SCORED_ROW_COLUMNS
    )
    return run.write("network_scores", metrics.with_prediction(scores_df))


def classification_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each tree model's confusion matrix, accuracy, precision, recall and ROC AUC on each pair's test set."""
    scores_df = _score_tree_models(JobRun(spark, data_dir, settings), IS_TEST)
    return metrics.classification_metrics(scores_df, ["family", *PAIR_KEY]).drop(
        "positives", "negatives"
    )


def pooled_roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each tree model's exact ROC AUC, pooled across all pairs, for the training and test sets."""
    pooled_df = metrics.classification_metrics(
        _score_tree_models(JobRun(spark, data_dir, settings)), ["family", "split"]
    )
    return pooled_df.select("family", "split", "positives", "negatives", "roc_auc")


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the tree models' precision, recall and false positives on the test set across decision thresholds."""
    return metrics.threshold_sweep(
        _score_tree_models(JobRun(spark, data_dir, settings), IS_TEST), ["family"]
    )


def backtest_direction_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest each tree model's test predictions as a long/flat strategy against a buy-and-hold baseline."""
    run = JobRun(spark, data_dir, settings)
    models = trees.load_ensembles(run.source("saved_trees"), FEATURE_COLUMNS)
    test_df = build_forecast_view(run).filter(IS_TEST)

    def generate_signals(df: DataFrame, _: Series) -> DataFrame:
        return metrics.with_prediction(
            trees.score_ensembles(
                df, models, FEATURE_COLUMNS, [*PAIR_BAR_KEY, "next_return"]
            )
        )

    series = Series.measure(
        test_df, ["symbol", "country"], ["bar_time"], settings.task_rows
    )
    results_df = series.divided_by("family").route(test_df, generate_signals, backtest)
    return results_df.select(
        "family", *PAIR_KEY, *results_df.drop("family", *PAIR_KEY).columns
    )


def explain_saved_trees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact Shapley values of the nine features for each tree model and test row."""
    run = JobRun(spark, data_dir, settings)
    models = trees.load_ensembles(run.source("saved_trees"), FEATURE_COLUMNS)
    return trees.explain_ensembles(
        build_forecast_view(run).filter(IS_TEST), models, FEATURE_COLUMNS, PAIR_BAR_KEY
    )


def explain_saved_networks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each network's probability for every test row to the nine features.

    Each pair's test rows serve as its background dataset.
    """
    run = JobRun(spark, data_dir, settings)
    networks = network.load_networks(run.source("saved_networks"), FEATURE_COLUMNS)
    return network.explain_networks(
        build_forecast_view(run).filter(IS_TEST),
        networks,
        FEATURE_COLUMNS,
        PAIR_BAR_KEY,
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank features by mean absolute attribution per tree model and pair, and report the direction of their effect."""
    return metrics.feature_importance(
        explain_saved_trees(spark, data_dir, settings), ["family", *PAIR_KEY]
    )


def attribution_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each tree model's features across all pairs, and summarize the effect of low and high feature values."""
    return metrics.attribution_summary(
        explain_saved_trees(spark, data_dir, settings), ["family"]
    )


def _score_tree_models(run: JobRun, condition: str = "true") -> DataFrame:
    models = trees.load_ensembles(run.source("saved_trees"), FEATURE_COLUMNS)
    return trees.score_ensembles(
        build_forecast_view(run).filter(condition),
        models,
        FEATURE_COLUMNS,
        SCORED_ROW_COLUMNS,
    )
