"""An incremental line index for log files that may be appended to, rotated or deleted.

Each update writes ``run=<n>/lines`` (the lines it read) and ``run=<n>/files`` (the read position of every
file). Both are committed with a single rename, so an interrupted update leaves the index unchanged.
A compaction is a run with all current lines and a ``whole`` marker. Earlier runs are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.operators.salting import join_salted
from tidetally.sinks.tables import ReleaseTable
from tidetally.sources.large_files import (
    INDEX_SCHEMA,
    LineRanges,
    list_files,
    with_fingerprints,
)
from tidetally.storage import SharedPath, materialize

_LINES_SCHEMA = f"{INDEX_SCHEMA}, line STRING, is_last BOOLEAN, run_no INT"
# Runs `first_run` through `last_run` hold the file's current contents. Its last line starts at `last_offset`.
_FILES_SCHEMA = (
    "path STRING, length BIGINT, modified TIMESTAMP, fingerprint BINARY, "
    "first_run INT, last_run INT, n_lines BIGINT, last_offset BIGINT"
)


class IncrementalLineIndex:
    """An index of numbered file lines whose update cost is proportional to the changed data.

    Files with unchanged size and modification time are skipped. If a file has grown and its indexed prefix still
    starts and ends with the same bytes, reading resumes at its last indexed line, which may have been incomplete
    or missing the LF after a CR. All other files are read in full. Deleted and empty files are removed from the index.
    """

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def update(self, path: str, range_bytes: int | None = None) -> DataFrame:
        """Index new content in the files at ``path`` and return the lines read by this update."""
        runs = self.folder.numbers("run")
        run_no = max(runs, default=0) + 1
        indexed = self._files(runs)
        with self.folder.workspace() as work_dir:
            listing = materialize(
                list_files(self.folder.spark, path), work_dir / "present"
            )
            join_keys = ["path", "length", "modified"]
            new_or_modified = listing.join(indexed, join_keys, "left_anti")
            changed = materialize(
                _find_resume_points(new_or_modified, indexed, run_no),
                work_dir / "changed",
            )
            new_lines = (
                LineRanges(changed, range_bytes)
                .lines()
                .withColumn("run_no", F.lit(run_no))
            )
            staged_lines = materialize(new_lines, work_dir / "run/lines")
            last_lines = staged_lines.filter("is_last").select(
                "path",
                F.col("line_no").alias("n_lines"),
                F.col("byte_offset").alias("last_offset"),
            )
            updated = (
                changed.join(last_lines, "path")
                .withColumn("last_run", F.lit(run_no))
                .select(*indexed.columns)
            )
            updated.unionByName(
                indexed.join(listing, join_keys, "left_semi")
            ).write.parquet(str(work_dir / "run/files"))
            (work_dir / "run").rename(self.folder / f"run={run_no}")
        return self._lines([run_no]).drop("is_last", "run_no")

    def lines(self) -> DataFrame:
        """Return the ``INDEX_SCHEMA`` columns and ``line`` for every line as of the latest update."""
        return self._standing(self.runs_in_use()).drop("is_last", "run_no")

    def compact(self) -> None:
        """Rewrite the current lines as one run sorted by file and line, dropping stale lines from rotated files."""
        if len(runs := self.runs_in_use()) < 2:
            return
        ordered = (
            self._standing(runs)
            .repartitionByRange("path", "line_no")
            .sortWithinPartitions("path", "line_no")
        )
        with self.folder.workspace() as work_dir:
            ordered.write.parquet(str(work_dir / "run/lines"), compression="zstd")
            self._files(runs).write.parquet(str(work_dir / "run/files"))
            (work_dir / "run/whole").make()
            (work_dir / "run").rename(self.folder / f"run={runs[-1] + 1}")

    def runs_in_use(self) -> list[int]:
        """Return the run numbers from the latest compaction onward. Earlier run folders are safe to delete."""
        runs = self.folder.numbers("run")
        last_compaction = next(
            (
                run
                for run in reversed(runs)
                if (self.folder / f"run={run}/whole").exists()
            ),
            0,
        )
        return [run for run in runs if run >= last_compaction]

    def _standing(self, runs: list[int]) -> DataFrame:
        files = self._files(runs).select("path", "n_lines", "first_run", "last_run")
        run_no = F.col("run_no")
        joined = join_salted(self._lines(runs), files, ["path"], "n_lines", ["line_no"])
        is_current = (run_no >= F.col("first_run")) & (
            ~F.col("is_last") | (run_no == F.col("last_run"))
        )
        return joined.filter(is_current).drop("first_run", "last_run")

    def _files(self, runs: list[int]) -> DataFrame:
        return ReleaseTable(self.folder).read(
            _FILES_SCHEMA, [f"run={run}/files" for run in runs[-1:]]
        )

    def _lines(self, runs: list[int]) -> DataFrame:
        return ReleaseTable(self.folder).read(
            _LINES_SCHEMA, [f"run={run}/lines" for run in runs]
        )


def _find_resume_points(
    changed: DataFrame, indexed: DataFrame, run_no: int
) -> DataFrame:
    """Return the changed files with their new fingerprint and the byte offset and line to resume from."""
    joined = changed.join(
        indexed.select("path", F.struct("*").alias("old")), "path", "left"
    )
    prefix_length = F.when(F.col("old.length") < F.col("length"), F.col("old.length"))
    length_columns = {"fingerprint": "length", "known_part": "known_length"}
    fingerprinted = with_fingerprints(
        joined.withColumn("known_length", prefix_length), length_columns
    )
    is_append = F.col("known_part") == F.col("old.fingerprint")
    return fingerprinted.select(
        *changed.columns,
        "fingerprint",
        F.when(is_append, F.col("old.first_run")).otherwise(run_no).alias("first_run"),
        F.when(is_append, F.col("old.last_offset")).otherwise(0).alias("from_byte"),
        F.when(is_append, F.col("old.n_lines") - 1).otherwise(0).alias("lines_before"),
    )
