"""Cached snapshots of an expensive stage's output, reused until they expire."""

import hashlib
import json
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pressgauge.sources.files import Folder
from pressgauge.sources.tables import Table, new_folder_name
from pressgauge.sources.tiles import TILE_COLUMN, read_tiles, write_tiles


def parameters_folder_name(parameters: dict[str, Any]) -> str:
    """Return a deterministic hash of the parameters for use as a folder name."""
    return hashlib.sha256(json.dumps(parameters, sort_keys=True).encode()).hexdigest()[
        :32
    ]


@dataclass(frozen=True)
class Snapshot:
    """A stage's output, the time its sources were read, and whether it was served from the cache.

    If the snapshot is bucketed by tile, ``tiled`` holds the same rows with the tile column.
    """

    rows: DataFrame
    data_time: datetime
    reused: bool
    tiled: DataFrame | None = None


class SnapshotStore:
    """Stores the snapshot of one stage for one set of parameters. Each parameter set has its own folder."""

    def __init__(self, folder: Folder, parameters: dict[str, Any], max_age: timedelta):
        self._table = Table(folder / parameters_folder_name(parameters))
        self._parameters = parameters
        self._max_age = max_age

    def fresh(self, now: datetime) -> Snapshot | None:
        """Return the stored snapshot, or None if it is missing, has expired or was written after ``now``."""
        metadata = self._table.notes
        if (
            not metadata
            or not timedelta(0)
            <= now - datetime.fromisoformat(metadata["written_at"])
            <= self._max_age
        ):
            return None
        tiled_df = self._tiled(
            self._table.manifest.folders[0], self._table.schema, metadata.get("buckets")
        )
        return Snapshot(
            self._table.read(),
            datetime.fromisoformat(metadata["data_time"]),
            reused=True,
            tiled=tiled_df,
        )

    def save(
        self,
        df: DataFrame,
        now: datetime,
        data_time: datetime,
        num_buckets: int | None = None,
    ) -> Snapshot:
        """Write a new snapshot, bucketed by tile if ``num_buckets`` is set.

        The previous snapshot is served until the new one is committed. An empty snapshot is returned but not
        committed, so a source outage is not cached for days.
        """
        if num_buckets:
            folder_name = new_folder_name()
            write_tiles(df, (self._table.folder / folder_name).path, num_buckets)
        else:
            (folder_name,) = self._table.stage(df)
        schema = df.drop(TILE_COLUMN).schema
        staged_df = self._table.read_staged([folder_name], schema)
        if not staged_df.isEmpty():
            metadata = {
                "parameters": self._parameters,
                "written_at": now.isoformat(),
                "data_time": data_time.isoformat(),
            }
            self._table.commit(
                [folder_name], schema, {**metadata, "buckets": num_buckets}
            )
        return Snapshot(
            staged_df,
            data_time,
            reused=False,
            tiled=self._tiled(folder_name, schema, num_buckets),
        )

    def _tiled(
        self, folder_name: str, schema: StructType, num_buckets: int | None
    ) -> DataFrame | None:
        return (
            read_tiles(
                self._table.spark,
                (self._table.folder / folder_name).path,
                schema,
                num_buckets,
            )
            if num_buckets
            else None
        )
