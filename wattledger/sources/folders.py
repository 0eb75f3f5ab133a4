"""Directory utilities and scratch storage for any file system that Spark supports."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_PUBLISH_LOCK = Lock()


class Folder:
    """A directory accessed through the Hadoop FileSystem API with a Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.path = path
        self._as_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(path)
        self._files = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._inside(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List the directory or a subdirectory, excluding marker and hidden files."""
        if not self.has(subdir):
            return []
        entries = self._files.listStatus(self._inside(subdir))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._inside(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists.

        On file systems where rename can overwrite, such as local disk, two processes can still race.
        """
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_bytes(temp_name, text.encode())
        with _PUBLISH_LOCK:
            if self.has(name) or not self._files.rename(
                self._inside(temp_name), self._inside(name)
            ):
                raise FileExistsError(
                    f"{self._root}/{name} was written by someone else"
                )

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield a randomly named temporary subdirectory and delete it on exit."""
        scratch_dir = self._inside(f"scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(scratch_dir)
        try:
            yield scratch_dir.toString()
        finally:
            self._files.delete(scratch_dir, True)

    def _inside(self, name: str):
        return self._as_path(self._root, name)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Where that is unset, a session on a single machine gets a temporary folder. A cluster does
    not, because its executors would each see a folder of their own.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_dir().name


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage for tables that outlive the call that writes them."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, computing it once and surviving executor loss."""
    return _round_trip_parquet(rows, new_workspace_path(rows.sparkSession, prefix))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame like `materialize`, deleting its files on exit."""
    with scratch_tables(rows.sparkSession) as materialize_temp:
        yield materialize_temp(rows)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are all deleted on exit."""
    with scratch_folder(spark) as scratch_dir:
        yield lambda rows: _round_trip_parquet(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory in shared storage."""
    return Folder(spark, get_shared_folder(spark)).scratch()


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wattledger-", ignore_cleanup_errors=True)
