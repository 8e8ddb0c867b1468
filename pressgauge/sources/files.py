"""File system helpers for the cluster's shared folder, scratch data and small text files."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# zstd compresses text much better than Spark's default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}
# Scratch folders created inside an active ``scratch_scope`` block, keyed by thread ID.
_SCRATCH_PATHS_BY_THREAD: dict[int, list[str]] = {}


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme and authority that non-Hadoop clients require."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return (
            self.exists() and self._files.getFileStatus(self._hadoop_path).isDirectory()
        )

    def names(self) -> list[str]:
        """List the folder's entry names in sorted order, excluding hidden entries."""
        entries = self._files.listStatus(self._hadoop_path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._files.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._entry(f"_{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time. This is a no-op on object stores."""
        self._files.setTimes(self._entry(name), epoch_millis, -1)

    def new_scratch(self) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        scratch = self / f"scratch-{uuid.uuid4().hex}"
        scratch.create()
        self._files.deleteOnExit(scratch._hadoop_path)
        _SCRATCH_PATHS_BY_THREAD.get(threading.get_ident(), []).append(scratch.path)
        return scratch

    def _entry(self, name: str):
        return self._hadoop_path.suffix(f"/{name}")


def get_shared_folder(spark: SparkSession) -> Folder:
    """This library's part of the folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting unset, in which case it gets a temporary folder. Either way, the
    context's checkpoints go there too.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="pressgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return Folder(spark, f"{root.rstrip('/')}/pressgauge")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for data that is needed only while the application runs."""
    return f"{get_shared_folder(spark).new_scratch().path}/data"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block. Scopes cannot be nested."""
    _SCRATCH_PATHS_BY_THREAD[threading.get_ident()] = []
    try:
        yield
    finally:
        for path in _SCRATCH_PATHS_BY_THREAD.pop(threading.get_ident()):
            _remove_scratch(Folder(spark, path))


@contextmanager
def temporary_path(spark: SparkSession) -> Iterator[str]:
    """Yield a path like :func:`new_scratch_path` and delete its folder when the block exits."""
    scratch = get_shared_folder(spark).new_scratch()
    try:
        yield f"{scratch.path}/data"
    finally:
        _remove_scratch(scratch)


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a checkpoint in the shared folder, preserving partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back in ``spark``, which defaults to their own session.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer accurate size statistics,
    so a later join broadcasts the result only if it really is small. ``options`` are passed to the writer.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _remove_scratch(scratch: Folder) -> None:
    scratch._files.delete(scratch._hadoop_path, True)
    scratch._files.cancelDeleteOnExit(scratch._hadoop_path)
