"""Parquet table writers: write-once, daily partition overwrite and idempotent append."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidetally.storage import SharedPath


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def appearing_whole(target: SharedPath) -> Iterator[SharedPath]:
    """Yield a staging path that is atomically renamed to ``target`` if the block succeeds.

    A crash therefore leaves no partial output to block the next run. If ``target`` is a directory with no
    visible data, as left by an interrupted write, it is backed up. Anything else at ``target`` is an error.
    """
    if target.names():
        raise FileExistsError(f"{target} already holds data")
    with target.parent.workspace() as staging_dir:
        yield staging_dir / target.name
        if target.exists():
            target.rename(
                target.parent / f"_unfinished-{target.name}-{uuid.uuid4().hex}"
            )
        (staging_dir / target.name).rename(target)


def build_once(
    spark: SparkSession,
    path: str,
    schema: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read the table at ``path``, creating it with ``build`` unless a previous run completed it."""
    target = SharedPath(spark, path)
    if not (target / "_SUCCESS").exists():
        with appearing_whole(target) as staging_path:
            build().write.partitionBy(*partition_by).parquet(str(staging_path))
    return spark.read.schema(schema).parquet(path)


def overwrite_day_partitions(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``utc_day`` partitions present in ``df`` and return the full table."""
    (
        df.hint("rebalance", "utc_day")
        .write.partitionBy("utc_day")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite")
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class ReleaseTable:
    """An append-only table of named releases, each committed atomically and only once."""

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def append(
        self, df: DataFrame, release: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` as ``release``. Does nothing if that release already exists."""
        target = self.folder / release
        if target.exists():
            return
        with self.folder.workspace() as staging_dir:
            df.write.partitionBy(*partition_by).parquet(str(staging_dir / release))
            (staging_dir / release).rename(target)

    def releases(self) -> list[str]:
        return self.folder.names()

    def read(self, schema: str, releases: Sequence[str] | None = None) -> DataFrame:
        """Read the columns in ``schema`` from the given releases (all by default)."""
        names = self.releases() if releases is None else releases
        reader = self.folder.spark.read.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(str(self.folder / name) for name in names))


class Outbox:
    """Persists the release a job is delivering, so that every retry delivers the same rows."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._own: SharedPath | None = None

    def prepare(
        self, release: str, build: Callable[[SharedPath], DataFrame]
    ) -> DataFrame:
        """Return the release's rows, calling ``build`` with a staging directory if they are not stored yet.

        A new release implies that the previous one is complete, so that one is deleted if this run wrote it.
        """
        target = self.folder / release
        if not target.exists():
            if self._own is not None:
                self._own.remove()
            with self.folder.workspace() as staging_dir:
                build(staging_dir).write.parquet(str(staging_dir / release))
                (staging_dir / release).rename(target)
            self._own = target
        return self.folder.spark.read.parquet(str(target))
