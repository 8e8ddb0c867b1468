"""A common interface to the four direction model families: fit by name, save, load, score and explain."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from pressgauge.columns import FEATURE_COLUMNS
from pressgauge.models.logistic import LogisticModel, fit_logistic
from pressgauge.models.network import GatedNetwork
from pressgauge.models.selection import NetworkSettings, fit_network
from pressgauge.models.tree_fitting import (
    BoostingSettings,
    ForestSettings,
    fit_boosted,
    fit_forest,
)
from pressgauge.models.trees import TreeEnsemble
from pressgauge.sources.tables import Table

MODEL_TYPES = {
    "logistic": LogisticModel,
    "forest": TreeEnsemble,
    "boosted": TreeEnsemble,
    "network": GatedNetwork,
}


class DirectionModel(Protocol):
    """A fitted model of any family."""

    features: tuple[str, ...]

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the predicted ``probability`` of an upward move."""

    def explain(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, ``feature_value``, ``attribution`` and ``base_value`` per row and ``feature``."""


@dataclass(frozen=True)
class ModelSettings:
    """The random seed and the hyperparameters for each model family."""

    seed: int = 42
    boosted: BoostingSettings = BoostingSettings()
    forest: ForestSettings = ForestSettings()
    network: NetworkSettings = NetworkSettings()


def validate_family(name: str) -> None:
    """Raise ``ValueError`` if ``name`` is not a known model family."""
    if name not in MODEL_TYPES:
        raise ValueError(
            f"Unknown model {name!r}; choose one of: {', '.join(MODEL_TYPES)}"
        )


def train_model(
    family: str,
    df: DataFrame,
    label_col: str,
    table: Table,
    settings: ModelSettings = ModelSettings(),
    features: Sequence[str] = FEATURE_COLUMNS,
    **metadata: object,
) -> DirectionModel:
    """Fit a model, save it with its feature order and ``metadata``, and return it as reloaded from the table."""
    save_model(
        table,
        family,
        fit_model(family, df, label_col, settings, features),
        features,
        **metadata,
    )
    return load_model(table)


def fit_model(
    family: str,
    df: DataFrame,
    label_col: str,
    settings: ModelSettings,
    features: Sequence[str],
) -> DataFrame:
    """Fit a model and return it as a DataFrame in its family's storage schema."""
    validate_family(family)
    if family == "boosted":
        return fit_boosted(df, features, label_col, settings.boosted, settings.seed)
    if family == "forest":
        return fit_forest(df, features, label_col, settings.forest, settings.seed)
    if family == "network":
        return fit_network(
            df, features, label_col, settings.network, settings.seed
        ).to_table(df.sparkSession)
    return fit_logistic(df, [features], label_col)[0].to_table(df.sparkSession)


def save_model(
    table: Table,
    family: str,
    model_df: DataFrame,
    features: Sequence[str],
    **metadata: object,
) -> None:
    """Overwrite the stored model. The previous version remains active until the write completes."""
    table.replace(model_df, family=family, features=list(features), **metadata)


def load_model(table: Table) -> DirectionModel:
    """Load the model most recently saved by :func:`save_model`."""
    model_df = table.read()
    return MODEL_TYPES[table.notes["family"]].from_table(
        model_df, table.notes["features"]
    )
