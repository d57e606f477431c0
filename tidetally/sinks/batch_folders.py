"""Sink that writes word counts as one folder of tab-separated text per batch."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.storage import SharedPath

_MILLIS = 1_000
_LINES_PER_WRITER = 5_000_000
_CONCURRENT_MOVES = 8
_MAX_TRACKED_BATCHES = 100_000
_ALL_BATCHES = range(-(2**62), 2**62)


class BatchFolders:
    """Reads and writes folders named ``<prefix>-<batch end in milliseconds>[.<suffix>]``.

    Each folder contains unquoted ``word<TAB>count`` lines. No folder is created for a batch without words.
    """

    def __init__(self, spark: SparkSession, prefix: str, suffix: str = ""):
        path = SharedPath(spark, prefix)
        self.parent = path.parent
        self._stem = f"{path.name}-"
        self._ending = f".{suffix}" if suffix else ""
        self._written: set[int] = set()

    def name(self, batch_end: Column) -> Column:
        millis = (batch_end * _MILLIS).cast("string")
        return F.concat(F.lit(self._stem), millis, F.lit(self._ending))

    def write(self, counts: DataFrame) -> None:
        """Publish the complete (batch_end, word, n) counts of any number of batches in one job."""
        lines = _repartition_for_write(counts).select(
            "batch_end", F.concat_ws("\t", "word", "n").alias("line")
        )
        with self.parent.workspace() as work_dir:
            staging_dir = work_dir / "batches"
            lines.write.partitionBy("batch_end").text(str(staging_dir))

            def publish_batch(batch_end: int) -> None:
                target = (
                    self.parent / f"{self._stem}{batch_end * _MILLIS}{self._ending}"
                )
                if target.exists():
                    target.rename(self._place_for_outdated(batch_end, work_dir))
                (staging_dir / f"batch_end={batch_end}").rename(target)
                self._written.add(batch_end)

            with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
                list(pool.map(publish_batch, staging_dir.numbers("batch_end")))
        if len(self._written) > 2 * _MAX_TRACKED_BATCHES:
            self._written = set(sorted(self._written)[-_MAX_TRACKED_BATCHES:])

    def _place_for_outdated(self, batch_end: int, work_dir: SharedPath) -> SharedPath:
        """Return the path to move a superseded batch folder to.

        Folders recently written by this run are discarded with ``work_dir``; others are archived in ``_superseded``.
        """
        folder = (
            work_dir
            if batch_end in self._written
            else (self.parent / "_superseded").make()
        )
        return folder / f"{self._stem}{batch_end * _MILLIS}-{uuid.uuid4().hex}"

    def read(self, batch_ends: range = _ALL_BATCHES) -> DataFrame:
        """Read the given batches as (batch_end, word, n) rows.

        Words may contain tabs and carriage returns, so the count is parsed from after the last tab. The format
        cannot escape a line feed, so a line without a count raises an error instead of being silently dropped.
        """
        folders = [
            str(self.parent / name)
            for name in self.parent.names()
            if self._is_among(name, batch_ends)
        ]
        lines = self.parent.spark.read.text(folders, lineSep="\n")
        folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
        millis = F.substring_index(
            F.left(folder, F.length(folder) - len(self._ending)), "-", -1
        )
        line = F.col("value")
        count = F.substring_index(line, "\t", -1)
        error_message = F.concat(
            F.lit("a line without a count in "),
            folder,
            F.lit("; read the job's table instead: "),
            line,
        )
        return lines.select(
            (millis.cast("bigint") / _MILLIS).cast("bigint").alias("batch_end"),
            F.left(line, F.length(line) - F.length(count) - 1).alias("word"),
            F.when(line.rlike(r"\t[0-9]+\z"), count.cast("bigint"))
            .otherwise(F.raise_error(error_message))
            .alias("n"),
        )

    def _is_among(self, name: str, batch_ends: range) -> bool:
        millis = name.removeprefix(self._stem).removesuffix(self._ending)
        is_batch_folder = (
            millis.isdecimal() and name == f"{self._stem}{millis}{self._ending}"
        )
        return is_batch_folder and int(millis) // _MILLIS in batch_ends


def _repartition_for_write(counts: DataFrame) -> DataFrame:
    """Range-partition the counts so that a large batch is written by many tasks and a small batch by one.

    Creating a folder costs more than writing a small batch, so batches are spread across the available
    cores even when their data would fit in a single task.
    """
    num_batches, num_lines = counts.agg(
        F.approx_count_distinct("batch_end"), F.count("*")
    ).first()
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_batches, parallelism), 1 + num_lines // _LINES_PER_WRITER
    )
    return counts.repartitionByRange(num_partitions, "batch_end", "word")
