"""Tests that the incremental line index matches a full rebuild after every update and reads only changed data."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_sorted
from tests.test_large_files import expected_line_rows
from tidetally import jobs
from tidetally.sinks.line_index import IncrementalLineIndex
from tidetally.storage import SharedPath


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    return tmp_path / "logs"


def collect_with_file_names(lines_df) -> list[tuple]:
    return collect_sorted(
        lines_df.withColumn("path", F.substring_index("path", "/", -1))
    )


def assert_up_to_date(index, logs_dir):
    expected = [
        (file.name, *line)
        for file in logs_dir.iterdir()
        for line in expected_line_rows(file.read_bytes())
    ]
    assert_rows_equal(collect_with_file_names(index.lines()), expected)


def test_update_handles_partial_writes_at_any_byte_offset(as_if_large, logs, tmp_path):
    index = IncrementalLineIndex(SharedPath(as_if_large, tmp_path / "index"))
    data = "one\r\n\r\U0001f6a7\n\ntwo\r\nend".encode()
    for appended_size in (0, 1, len(data)):
        for initial_size in range(len(data)):
            (logs / f"cut-{initial_size}").write_bytes(
                data[: initial_size + appended_size]
            )
        index.update(str(logs), range_bytes=3)
        assert_up_to_date(index, logs)


def test_only_new_lines_and_replaced_files_are_read(spark, logs, tmp_path):
    index = IncrementalLineIndex(SharedPath(spark, tmp_path / "index"))
    initial_data = b"".join(b"line %d\n" % n for n in range(1, 3001))
    for name in ("still", "grown", "rotated", "shortened", "emptied", "gone"):
        (logs / name).write_bytes(
            initial_data if name in ("still", "grown") else b"a\nb\n"
        )
    index.update(str(logs))

    changes = {
        "grown": initial_data + b"more\n",
        "rotated": b"x\ny\nz\n",
        "shortened": b"a\n",
        "emptied": b"",
        "new": b"n",
    }
    for name, data in changes.items():
        (logs / name).write_bytes(data)
    (logs / "gone").unlink()
    rows_read = collect_with_file_names(
        index.update(str(logs)).select("path", "line_no")
    )
    rotated_rows = [("rotated", 1), ("rotated", 2), ("rotated", 3)]
    assert_rows_equal(
        rows_read,
        [("grown", 3000), ("grown", 3001), ("new", 1), *rotated_rows, ("shortened", 1)],
    )
    assert_up_to_date(index, logs)

    assert index.update(str(logs)).isEmpty()
    assert_up_to_date(index, logs)
    assert collect_with_file_names(
        jobs.fetch_lines(spark, str(tmp_path / "index"), 3001)
    ) == [("grown", 3001, "more")]


def test_failed_update_leaves_index_unchanged(spark, logs, tmp_path, monkeypatch):
    args = spark, str(logs), str(tmp_path / "index")
    index = IncrementalLineIndex(SharedPath(spark, tmp_path / "index"))
    assert jobs.update_line_index(*args).isEmpty()
    (logs / "log").write_bytes(b"a\nb")

    def fail_rename(*_):
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk"):
        patch.setattr(SharedPath, "rename", fail_rename)
        jobs.update_line_index(*args)
    assert index.lines().isEmpty()
    jobs.update_line_index(*args)
    assert_up_to_date(index, logs)


def test_compaction_supersedes_earlier_runs_and_allows_further_updates(
    spark, logs, tmp_path
):
    index = IncrementalLineIndex(SharedPath(spark, tmp_path / "index"))
    states = [
        (b"a\nb", b"old\nlines\n", [1]),
        (b"a\nbc\r", b"new\n", [3]),
        (b"a\nbc\r\nd", b"new\n", [3, 4]),
    ]
    for growing_data, rotating_data, expected_runs in states:
        (logs / "growing").write_bytes(growing_data)
        (logs / "rotating").write_bytes(rotating_data)
        lines_df = jobs.update_line_index(
            spark, str(logs), str(index.folder), most_runs=len(expected_runs)
        )
        assert {file.split("/")[-3] for file in lines_df.inputFiles()} == {
            f"run={run}" for run in expected_runs
        }
        assert_up_to_date(index, logs)
    assert spark.read.parquet(str(index.folder / "run=3/lines")).count() == 3
