"""A model's preprocessing state, or basis: its feature scaler and the start time of its indicator history.

Predictions are only valid with the basis used in training. Every build of the forecast table overwrites the shared
scaler, and the lookback window moves forward, so each model is saved with a snapshot of both in a single commit.
"""

from dataclasses import replace
from datetime import datetime, timedelta
from typing import Any

from pressgauge.plans.run import JobRun
from pressgauge.settings import Settings
from pressgauge.sources.tables import Table

FORECAST_SCALER = "forecast_scaler"


def period_metadata(settings: Settings) -> dict[str, str]:
    """Return the start times of the history and the test period as table metadata."""
    return {
        "history_start": settings.lookback.start.isoformat(),
        "cut_time": settings.cut_time.isoformat(),
    }


def basis_metadata(run: JobRun, model_table: Table) -> dict[str, Any]:
    """Return metadata that pins the next write of ``model_table`` to the current forecast scaler and history start."""
    scaler_table = run.table(FORECAST_SCALER)
    return {
        **model_table.attach(scaler_table.read()),
        "history_start": scaler_table.notes["history_start"],
    }


def align_lookback_to_basis(run: JobRun, basis_table: Table) -> JobRun:
    """Return an equivalent run whose lookback window starts exactly at the stored ``history_start``."""
    lookback_hours = (
        run.settings.as_of - datetime.fromisoformat(basis_table.notes["history_start"])
    ) / timedelta(hours=1)
    if lookback_hours == run.settings.lookback_hours:
        return run
    return JobRun(
        run.spark,
        run.data_dir,
        replace(run.settings, lookback_hours=lookback_hours, store_dir=run.store.path),
    )
