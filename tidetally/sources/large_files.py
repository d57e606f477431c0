"""Read text files of any size in parallel, with line numbers.

Spark's text source does not expose line numbers, byte offsets or line endings, and it drops the byte
order mark. This module splits files into byte ranges instead. A line belongs to the range in which it
starts; the byte before a range determines whether a line starts on its boundary. The first pass counts
the lines in each range, a running sum gives each range its first line number, and the second pass reads
the lines. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_div
from tidetally.functions.text import decode
from tidetally.operators.ordering import SLICE, with_running_aggregates
from tidetally.storage import materialize, resolve_arrow_path

# Maximum bytes a task holds in memory at once, excluding the remainder of the range's last line.
RANGE_BYTES = 8 << 20
INDEX_SCHEMA = (
    "path STRING, line_no BIGINT, byte_offset BIGINT, n_bytes BIGINT, ending STRING"
)

_RANGES_PER_TASK = 16
_RANGES_PER_SLICE = 10_000
_LOOK_AHEAD_BYTES = 64 << 10
_FINGERPRINT_BYTES = 4 << 10
_LF, _CR = b"\n\r"
# Indexed by has_lf + 2 * has_cr.
_LINE_ENDINGS = pa.array([None, "LF", "CR", "CRLF"])


def read_numbered_lines(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read the uncompressed files at ``path`` into one row per line, with ``INDEX_SCHEMA`` plus ``line``.

    Lines end with LF, CR or CRLF and are numbered from 1 in each file. ``n_bytes`` excludes the
    ``ending``, which is null for an unterminated last line. Blank lines are included, and empty files
    produce no rows. Invalid UTF-8 is replaced with U+FFFD. The result does not depend on ``range_bytes``.
    """
    return LineRanges.of_whole_files(spark, path, range_bytes).lines().drop("is_last")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (path, length, modified) for each non-empty file at ``path`` without opening it."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        "path", "length", F.col("modificationTime").alias("modified")
    ).filter(F.col("length") > 0)


class LineRanges:
    """Files split into byte ranges, with a materialized count of the lines that start in each range.

    ``files`` has the columns (path, length, from_byte, lines_before). Each file is read from ``from_byte``,
    which must be the start of a line, up to ``length``. Data appended in the meantime is ignored.
    """

    def __init__(self, files: DataFrame, range_bytes: int | None = None):
        start, length = F.col("start"), F.col("length")
        total_bytes = files.agg(F.sum(length - F.col("from_byte"))).first()[0] or 0
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        size = range_bytes or min(RANGE_BYTES, total_bytes // max(parallelism, 2) + 1)
        self._tasks = max(parallelism, total_bytes // (RANGE_BYTES * _RANGES_PER_TASK))

        starts = F.explode(F.sequence("from_byte", length - 1, F.lit(size))).alias(
            "start"
        )
        ranges = files.select("path", length, "lines_before", starts).withColumn(
            "end", F.least(start + size, length)
        )
        counted = ranges.repartition(self._tasks).mapInArrow(
            _count_lines, f"{ranges.schema.toDDL()}, lines BIGINT"
        )
        sliced = materialize(counted).withColumn(
            SLICE, floor_div(start, size * _RANGES_PER_SLICE)
        )
        self._ranges = sliced.filter(F.col("lines") > 0)

    @classmethod
    def of_whole_files(
        cls, spark: SparkSession, path: str, range_bytes: int | None = None
    ) -> LineRanges:
        zero = F.lit(0).cast("bigint")
        return cls(
            list_files(spark, path).withColumns(
                {"from_byte": zero, "lines_before": zero}
            ),
            range_bytes,
        )

    def line_counts(self) -> DataFrame:
        """Return (path, n_lines) without rereading the files."""
        return self._ranges.groupBy("path").agg(
            (F.max("lines_before") + F.sum("lines")).alias("n_lines")
        )

    def lines(self) -> DataFrame:
        """Return the ``INDEX_SCHEMA`` columns, ``line``, and an ``is_last`` flag for each file's last line."""
        cumulative = with_running_aggregates(
            self._ranges, ["path"], ["start"], {"lines": F.sum}, include_current=False
        )
        numbered = cumulative.withColumn(
            "lines", F.col("lines_before") + F.coalesce("lines", F.lit(0))
        )
        sorted_ranges = numbered.repartitionByRange(
            self._tasks, "path", "start"
        ).sortWithinPartitions("path", "start")
        lines_df = sorted_ranges.mapInArrow(
            _read_lines, f"{INDEX_SCHEMA}, line BINARY, is_last BOOLEAN"
        )
        return lines_df.withColumn("line", decode(F.col("line")))


def with_fingerprints(files_df: DataFrame, lengths: Mapping[str, str]) -> DataFrame:
    """Add a fingerprint column for each key of ``lengths``, hashing both ends of the file's first N bytes.

    Each value of ``lengths`` names the column that holds N. A null length produces a null fingerprint.
    """
    added_ddl = ", ".join(f"{name} BINARY" for name in lengths)
    return files_df.mapInArrow(
        partial(_compute_fingerprints, dict(lengths)),
        f"{files_df.schema.toDDL()}, {added_ddl}",
    )


def fetch_lines(index_df: DataFrame) -> DataFrame:
    """Return (path, line_no, line) for each index entry, reading by byte offset to avoid a file scan."""
    offsets_df = index_df.select("path", "line_no", "byte_offset", "n_bytes")
    lines_df = offsets_df.mapInArrow(
        _read_lines_at_offsets, "path STRING, line_no BIGINT, line BINARY"
    )
    return lines_df.withColumn("line", decode(F.col("line")))


def _iter_rows_with_files(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.NativeFile, dict]]:
    """Yield (file, row) pairs, reusing the file handle for consecutive rows with the same path."""
    for location, rows in groupby(batch.to_pylist(), itemgetter("path")):
        file_system, path = resolve_arrow_path(location)
        with file_system.open_input_file(path) as file:
            yield from ((file, row) for row in rows)


def _line_starts(file: pa.NativeFile, start: int, end: int) -> np.ndarray:
    """Return the byte offsets in ``[start, end)`` at which a line starts."""
    raw = (
        file.read_at(end - start + 1, start - 1)
        if start
        else b"\n" + file.read_at(end, 0)
    )
    if len(raw) != end - start + 1:
        raise OSError("a file got shorter while its lines were being numbered")
    data = np.frombuffer(raw, np.uint8)
    previous, current = data[:-1], data[1:]
    return start + np.flatnonzero(
        (previous == _LF) | ((previous == _CR) & (current != _LF))
    )


def _next_line_start(file: pa.NativeFile, start: int, length: int) -> int:
    for offset in range(start, length, _LOOK_AHEAD_BYTES):
        if len(
            starts := _line_starts(
                file, offset, min(offset + _LOOK_AHEAD_BYTES, length)
            )
        ):
            return int(starts[0])
    return length


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            len(_line_starts(file, row["start"], row["end"]))
            for file, row in _iter_rows_with_files(batch)
        ]
        yield batch.append_column("lines", pa.array(counts, pa.int64()))


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, row in _iter_rows_with_files(batch):
            starts = _line_starts(file, row["start"], row["end"])
            first, end = int(starts[0]), _next_line_start(
                file, row["end"], row["length"]
            )
            data = np.frombuffer(file.read_at(end - first, first), np.uint8)
            # CR and LF appear only in the line ending, at most once each per line.
            has_lf, has_cr = (
                np.logical_or.reduceat(data == eol_byte, starts - first)
                for eol_byte in (_LF, _CR)
            )
            n_bytes = np.diff(starts, append=end) - has_lf - has_cr
            text = data[(data != _LF) & (data != _CR)]
            offsets = np.concatenate([[0], np.cumsum(n_bytes)])
            columns = {
                "path": pa.repeat(row["path"], len(starts)),
                "line_no": row["lines"] + 1 + np.arange(len(starts)),
                "byte_offset": starts,
                "n_bytes": n_bytes,
                "ending": _LINE_ENDINGS.take(has_lf + 2 * has_cr),
                "line": pa.Array.from_buffers(
                    pa.binary(),
                    len(starts),
                    [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)],
                ),
                "is_last": np.append(starts[1:], end) == row["length"],
            }
            yield pa.record_batch(columns)


def _fingerprint(file: pa.NativeFile, length: int | None) -> bytes | None:
    if length is None:
        return None
    size = min(length, _FINGERPRINT_BYTES)
    return sha256(file.read_at(size, 0) + file.read_at(size, length - size)).digest()


def _compute_fingerprints(
    lengths: dict[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _iter_rows_with_files(batch.select(["path", *lengths.values()]))
        digests = [
            {name: _fingerprint(file, row[length]) for name, length in lengths.items()}
            for file, row in rows
        ]
        new_columns = [
            pa.array([row[name] for row in digests], pa.binary()) for name in lengths
        ]
        yield pa.record_batch(
            [*batch.columns, *new_columns], [*batch.column_names, *lengths]
        )


def _read_lines_at_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [
            file.read_at(row["n_bytes"], row["byte_offset"])
            for file, row in _iter_rows_with_files(batch)
        ]
        yield batch.select(["path", "line_no"]).append_column(
            "line", pa.array(lines, pa.binary())
        )
