"""Utilities for accessing the cluster's shared file system and materializing intermediate results."""

from __future__ import annotations

import copy
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 2_000_000

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3"}


class SharedPath:
    """A file or directory on any file system accessible to the Spark session.

    Output is committed by renaming a completed directory, so the file system must support atomic
    renames, as Spark's streaming checkpoints already require.
    """

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._fs.makeQualified(path).toString()

    def __truediv__(self, name: str) -> SharedPath:
        return self._at(f"{self._location.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self._location

    def _at(self, location: str) -> SharedPath:
        new_path = copy.copy(self)
        new_path._location = location
        return new_path

    @property
    def _path(self):
        return self._hadoop_path(self._location)

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return self._at(self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names, excluding those Spark treats as hidden (prefixed with ``_`` or ``.``)."""
        if not self.exists():
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        entry_names = (path.rpartition("/")[2] for path in self._texts(paths))
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def data_files(self) -> set[str]:
        """Return the URIs of all files at or below this path that Spark would read."""
        if not self._fs.globStatus(self._path):
            return set()
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self._location)
        )
        return set(self._texts(files._jdf.inputFiles()))

    def _texts(self, java_array) -> list[str]:
        """Convert a Java array to strings, joining them in the JVM to avoid per-element Py4J calls."""
        joined = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(java_array)
            .mkString("\0")
        )
        return joined.split("\0") if joined else []

    def numbers(self, column: str) -> list[int]:
        """Return the integer partition values of the ``<column>=<value>`` directories in ascending order."""
        parts = (name.partition("=") for name in self.names())
        return sorted(int(value) for key, _, value in parts if key == column)

    def make(self) -> SharedPath:
        self._fs.mkdirs(self._path)
        return self

    def rename(self, target: SharedPath) -> None:
        """Move this path to ``target``. The target must not exist, but its parent must."""
        path = target._path
        if self._fs.exists(path) or not self._fs.rename(self._path, path):
            raise OSError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = self.parent / f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(staging_path._path)) as stream:
            stream.write(bytearray(text.encode()))
        staging_path.rename(self)

    @contextmanager
    def workspace(self) -> Iterator[SharedPath]:
        """Yield a new hidden staging subdirectory, which is deleted with any remaining contents on exit."""
        staging_dir = (self / f"_work-{uuid.uuid4().hex}").make()
        try:
            yield staging_dir
        finally:
            staging_dir.remove()


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a ``SharedPath`` string to an Arrow file system and path, as Python workers cannot use Hadoop's."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), f"/{path.lstrip('/')}"
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidetally-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, output_dir: SharedPath | None = None) -> DataFrame:
    """Write ``rows`` to a new shared directory and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a join broadcasts the rows only if they are small, and otherwise shuffles them and
    splits skewed partitions. Without ``output_dir``, they stay in scratch space until the session ends.
    """
    spark = rows.sparkSession
    target = output_dir or SharedPath(spark, new_scratch_path(spark, "rows"))
    rows.write.parquet(str(target), compression="zstd")
    if output_dir is None:
        target.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(str(target))


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that grouping or joining on it does not shuffle them."""
    spark = rows.sparkSession
    target = SharedPath(spark, new_scratch_path(spark, "buckets"))
    table_name = target.name.replace("-", "_")
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=str(target)
    )
    target.remove_at_exit()
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog table. The plan now has the bucket spec, and dropping the table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's size is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def broadcast_if_few(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast up to ``max_rows`` rows, else hint a shuffle. Expects materialized rows of small fixed width."""
    return F.broadcast(df) if df.count() <= max_rows else df.hint("shuffle_hash")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory or on disk for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
