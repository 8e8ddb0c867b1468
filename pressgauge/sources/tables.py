"""Parquet tables with atomic commits, which remain readable if a job fails mid-write.

Every write goes to a new directory. A small manifest, written last, lists the directories that make up the table, and
readers use only the latest manifest. Nothing is overwritten or deleted. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pressgauge.sources.files import COMPRESSION_OPTIONS, Folder

# Write directories are named as partitions of this column, so Spark's partition discovery works across several writes.
WRITE_ID_COLUMN = "write"


@dataclass(frozen=True)
class Manifest:
    """A table version: its data directories, schema and commit metadata (``notes``)."""

    number: int
    folders: list[str]
    schema: dict[str, Any]
    notes: dict[str, Any]


class Table:
    """A table that supports atomic overwrites, either in full or by partition."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self._manifests = folder / "_commits"

    @cached_property
    def manifest(self) -> Manifest:
        if manifest_files := self._manifests.names():
            return Manifest(**json.loads(self._manifests.read_text(manifest_files[-1])))
        return Manifest(0, [], StructType().jsonValue(), {})

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata of the latest commit, such as the writer's parameters or progress."""
        return self.manifest.notes

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.manifest.schema)

    def exists(self) -> bool:
        return self.manifest.number > 0

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No finished write in {self.folder.path}")
        return self.read_staged(self.manifest.folders, self.schema)

    def read_partitions(self, column: str, values: Iterable[object]) -> DataFrame:
        """Read the given values of the first partition column without listing any other directory."""
        return self.read_staged(sorted(self._folders_of(column, values)), self.schema)

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self.commit(self.stage(rows), rows.schema, notes)
        return self.read()

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        values: Iterable[object],
        **notes: Any,
    ) -> None:
        """Overwrite the partitions for the given values of the first partition column with ``rows``."""
        retained_folders = set(self.manifest.folders) - self._folders_of(
            partition_by[0], values
        )
        self.commit(
            [*sorted(retained_folders), *self.stage(rows, partition_by)],
            rows.schema,
            notes,
        )

    def attach(self, rows: DataFrame) -> dict[str, Any]:
        """Stage rows with their own schema and return the notes that make them a commit's :meth:`attachment`."""
        return {
            "attachment": self.stage(rows)[0],
            "attachment_schema": rows.schema.jsonValue(),
        }

    def attachment(self) -> DataFrame:
        return self.read_staged(
            [self.notes["attachment"]],
            StructType.fromJson(self.notes["attachment_schema"]),
        )

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> list[str]:
        """Write rows that stay invisible to readers until committed. Return their directory, or one per partition."""
        name = new_folder_name()
        rows.write.options(**COMPRESSION_OPTIONS).partitionBy(*partition_by).parquet(
            f"{self.folder.path}/{name}"
        )
        return (
            [f"{name}/{partition}" for partition in (self.folder / name).names()]
            if partition_by
            else [name]
        )

    def read_staged(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given directories, whether or not they are committed."""
        reader = self.spark.read.schema(schema)
        paths = [f"{self.folder.path}/{name}" for name in folders]
        if any("/" in name for name in folders):
            return (
                reader.option("basePath", self.folder.path)
                .parquet(*paths)
                .select(*map(quote_identifier, schema.names))
            )
        return reader.parquet(*paths)

    def commit(
        self, folders: Sequence[str], schema: StructType, notes: dict[str, Any]
    ) -> None:
        """Commit these directories as the new version. Fail if another writer committed since the manifest was read."""
        manifest = Manifest(
            self.manifest.number + 1, list(folders), schema.jsonValue(), notes
        )
        self._manifests.create_text(
            f"{manifest.number:010d}.json", json.dumps(asdict(manifest))
        )
        self.manifest = manifest

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, which a retention policy may delete while no job uses the table."""
        referenced = {self.notes.get("attachment"), *self.manifest.folders}
        partitioned_writes = {
            name.split("/")[0] for name in self.manifest.folders
        } - referenced
        partitions = [
            f"{write_dir}/{name}"
            for write_dir in partitioned_writes
            for name in (self.folder / write_dir).names()
        ]
        unused = {*self.folder.names(), *partitions} - referenced - partitioned_writes
        return [f"{self.folder.path}/{name}" for name in sorted(unused)]

    def _folders_of(self, column: str, values: Iterable[object]) -> set[str]:
        partition_names = {f"{column}={value}" for value in values}
        return {
            name
            for name in self.manifest.folders
            if name.rpartition("/")[2] in partition_names
        }


def new_folder_name() -> str:
    return f"{WRITE_ID_COLUMN}=w{uuid.uuid4().hex}"


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that dots and other special characters are treated literally."""
    return "`{}`".format(name.replace("`", "``"))


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a table written by any job."""
    return Table(Folder(spark, path)).read()
