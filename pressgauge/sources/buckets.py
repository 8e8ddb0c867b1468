"""An append-only Spark bucketed table that supports batch key lookups without shuffling the stored rows."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pressgauge.sources.files import COMPRESSION_OPTIONS, Folder
from pressgauge.sources.sizing import collect_bounded, next_power_of_two
from pressgauge.sources.tables import Table, new_folder_name

BUCKET_ROWS = 100_000
MIN_BUCKETS, MAX_BUCKETS = 8, 2**16
# The table is rebucketed once the required bucket count reaches this multiple of the current count.
BUCKET_GROWTH_FACTOR = 4
# Up to this many keys are looked up with an IN predicate. The low Bloom filter false positive rate lets the scan
# skip most row groups.
MAX_LISTED_KEYS, FALSE_HIT_RATE = 2_000, 1e-5
# Up to this many files can be selected with an IN predicate on the file name hash.
MAX_LISTED_FILES = 2 * MAX_BUCKETS
FILE_HASH = "xxhash64(_metadata.file_name)"


class BucketedTable(Table):
    """A table bucketed by a binary ``key``, with a Parquet Bloom filter on the key in every row group.

    The table consists of all files under a single folder. Appends add whole files, so an interrupted append can leave
    a subset of its rows in the table, but never a partial row.
    """

    def __init__(self, folder: Folder, columns: str, key: str):
        super().__init__(folder)
        self._columns, self._key = columns, key

    @property
    def buckets(self) -> int:
        return self.notes.get("buckets", 0)

    def read(self) -> DataFrame:
        """Read the table with its bucketing metadata, so a join on the key shuffles only the other side."""
        if not self.exists():
            return self.read_staged([], StructType.fromDDL(self._columns))
        path = (self.folder / self.manifest.folders[0]).path
        return read_buckets(self.spark, path, self._columns, self._key, self.buckets)

    def scan(self) -> DataFrame:
        """Read the table as plain Parquet, without bucketing metadata.

        Spark treats the output of :meth:`read` as already partitioned by key, even when tasks mix buckets.
        """
        return super().read().select(*self.schema.names)

    def matching(
        self, keys: DataFrame, count: int, skip_files: bool = False
    ) -> DataFrame:
        """Return the stored rows that match ``count`` distinct keys.

        A small key set is pushed down as a filter that prunes buckets and row groups. A larger one is shuffled to the
        table's buckets as the build side of a hash join, which avoids sorting the stored rows. With ``skip_files``,
        the key column is scanned first to find the matching files, and other columns are read only from those files.
        """
        keys, stored = keys.select(self._key), self.read()
        if count <= MAX_LISTED_KEYS:
            key_rows = collect_bounded(keys, MAX_LISTED_KEYS, "keys")
            return stored.filter(
                _build_in_predicate(
                    self._key, [f"X'{key.hex()}'" for (key,) in key_rows]
                )
            )
        if skip_files and self.exists():
            matched_df = self.join(
                stored.selectExpr(self._key, f"{FILE_HASH} AS file"),
                keys,
                count,
                "left_semi",
            )
            file_hashes = (
                matched_df.select("file").distinct().take(MAX_LISTED_FILES + 1)
            )
            if len(file_hashes) <= MAX_LISTED_FILES:
                stored = stored.filter(
                    _build_in_predicate(
                        FILE_HASH, [f"{file_hash}L" for (file_hash,) in file_hashes]
                    )
                )
        return self.join(stored, keys, count, "left_semi")

    def join(
        self, stored: DataFrame, batch_df: DataFrame, count: int, how: str
    ) -> DataFrame:
        """Join rows from :meth:`read` to a batch of ``count`` distinct keys without shuffling the stored rows."""
        fits_in_memory = count <= BUCKET_GROWTH_FACTOR * BUCKET_ROWS * self.buckets
        return stored.join(
            batch_df.hint("shuffle_hash" if fits_in_memory else "merge"), self._key, how
        )

    def reserve(self, rows: int) -> None:
        """Ensure the table exists and has enough buckets for a total of ``rows`` rows."""
        required_buckets = min(
            max(next_power_of_two(rows / BUCKET_ROWS), MIN_BUCKETS), MAX_BUCKETS
        )
        if required_buckets >= BUCKET_GROWTH_FACTOR * self.buckets:
            self.rewrite(required_buckets)

    def rewrite(self, buckets: int | None = None) -> None:
        """Compact the table to one file per bucket, which speeds up reads after many small appends."""
        buckets = buckets or self.buckets or MIN_BUCKETS
        with self._successor(buckets) as folder:
            if self.exists():
                stored = self.scan()
                self._write(
                    stored.repartition(buckets, self._key),
                    stored.count(),
                    folder,
                    buckets,
                )

    def retain(self, keys: DataFrame, count: int) -> None:
        """Rewrite the table with only the rows matching ``count`` distinct keys, without shuffling stored rows."""
        with self._successor(self.buckets) as folder:
            self._write(
                self.join(self.read(), keys.select(self._key), count, "left_semi"),
                count,
                folder,
                self.buckets,
            )

    def placed(self, rows: DataFrame, min_tasks: int) -> DataFrame:
        """Repartition by key so each task holds whole buckets or part of one, and an append writes few files."""
        return rows.repartition(next_power_of_two(min_tasks), self._key)

    def append(self, rows: DataFrame, expected_rows: int) -> int:
        """Append rows and return the number written. Their keys must not already be in the table."""
        path = self._write(
            rows, expected_rows, self.folder / self.manifest.folders[0], self.buckets
        )
        return self.spark.read.schema(self._columns).parquet(path).count()

    def note(self, **notes: Any) -> None:
        self.commit(self.manifest.folders, self.schema, {**self.notes, **notes})

    def _write(
        self, rows: DataFrame, expected_rows: int, folder: Folder, buckets: int
    ) -> str:
        # Use a unique subfolder: in a shared one, a later write would also commit files left by a killed write.
        path = f"{folder.path}/append=a{uuid.uuid4().hex}"
        bloom_filter_options = {
            f"parquet.bloom.filter.expected.ndv#{self._key}": max(
                math.ceil(expected_rows / buckets), 100
            ),
            f"parquet.bloom.filter.fpp#{self._key}": FALSE_HIT_RATE,
        }
        write_buckets(rows, path, self._key, buckets, **bloom_filter_options)
        return path

    @contextmanager
    def _successor(self, buckets: int) -> Iterator[Folder]:
        """Yield a new folder and commit it as the table's next version if the block succeeds."""
        folder_name = new_folder_name()
        (self.folder / folder_name).create()
        yield self.folder / folder_name
        self.commit(
            [folder_name],
            StructType.fromDDL(self._columns),
            {**self.notes, "buckets": buckets},
        )


def write_buckets(
    rows: DataFrame, path: str, key: str, buckets: int, **options: object
) -> None:
    """Write Parquet files bucketed by ``key``. ``options`` are passed to the writer."""
    with _temporary_table_name(rows.sparkSession) as table_name:
        rows.write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", path=path, **COMPRESSION_OPTIONS, **options
        )


def read_buckets(
    spark: SparkSession, path: str, columns: str, key: str, buckets: int
) -> DataFrame:
    """Read all files that :func:`write_buckets` wrote under ``path`` as a bucketed table."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through the catalog. The table is external, so dropping it deletes no files.
    """
    table_name = f"pressgauge_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _build_in_predicate(value: str, literals: Sequence[str]) -> str:
    """Build an IN predicate as a SQL string, so a long list reaches the JVM in a single call."""
    return f"{value} IN ({', '.join(literals)})" if literals else "false"
