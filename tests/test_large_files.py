"""Tests for numbering the lines of files that are split across multiple tasks."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    physical_plan,
    collect_sorted,
    get_scan_filters,
)
from tidetally import jobs
from tidetally.sources.large_files import read_numbered_lines

# Synthetic files, one of which deliberately contains invalid UTF-8.
PIECES = [
    "\n",
    "\r",
    "\r\n",
    "\r\n",
    "a",
    "é",
    "\U0001f6a7",
    "\u2028",
    "\x0c",
    "\ufeff",
    "\x00",
]
FILES = {
    "mixed": "".join(random.Random(0).choices(PIECES, k=300)).encode(),
    "only cr": b"one\rtwo\r\rthree\r",
    "50%.txt": "\ufeffmarked\r\nno ending".encode(),
    "long": b"short\n" + b"x" * 500 + b"\r\n\xff\xe2\x82\n",
    "blank": b"\n",
    "empty": b"",
}


def expected_line_rows(data: bytes) -> list[tuple]:
    line_endings = {b"\n": "LF", b"\r": "CR", b"\r\n": "CRLF", b"": None}
    matches = (
        match for match in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|\Z)", data) if match[0]
    )
    return [
        (
            line_no,
            match.start(),
            len(match[1]),
            line_endings[match[2]],
            match[1].decode(errors="replace"),
        )
        for line_no, match in enumerate(matches, 1)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("texts")
    for name, data in FILES.items():
        (input_dir / name).write_bytes(data)
    return input_dir


@pytest.mark.parametrize("name", ["1", "2", "7", "100000"])
def test_lines_are_independent_of_split_boundaries(
    as_if_large, folder, side_by_side, request, name
):
    def check(name):
        lines_df = read_numbered_lines(as_if_large, str(folder), int(name))
        actual_df = lines_df.withColumn("path", F.substring_index("path", "/", -1))
        assert_rows_equal(
            collect_sorted(actual_df),
            [
                (file, *line)
                for file, data in FILES.items()
                for line in expected_line_rows(data)
            ],
        )

    side_by_side(request, check)


def test_reads_single_file_in_parallel_without_shuffling_text(spark, tmp_path):
    data = (
        b"".join(
            b"line %d%s" % (n, [b"\n", b"\r", b"\r\n"][n % 3]) for n in range(40_000)
        )
        + b"y" * 200_000
    )
    (tmp_path / "big").write_bytes(data)
    lines_df = read_numbered_lines(spark, str(tmp_path / "big"), range_bytes=16)
    rows = collect_sorted(
        lines_df.drop("path").withColumn("task", F.spark_partition_id())
    )
    assert [row[:-1] for row in rows] == expected_line_rows(data)
    assert (
        len({row[-1] for row in rows}) > 1 or spark.sparkContext.defaultParallelism == 1
    )
    assert physical_plan(lines_df).index("MapInArrow") < physical_plan(lines_df).index(
        "Exchange"
    )


def test_index_without_text_fetches_lines_from_source_file(spark, folder, tmp_path):
    index_df = jobs.index_lines(
        spark, str(folder / "mixed"), str(tmp_path / "index"), with_text=False
    )
    assert "line" not in index_df.columns
    fetched_df = jobs.fetch_lines(spark, str(tmp_path / "index"), 20, 60)
    assert "line_no" in get_scan_filters(fetched_df)["PushedFilters"]
    assert collect_sorted(fetched_df.drop("path")) == [
        (line[0], line[-1]) for line in expected_line_rows(FILES["mixed"])[19:60]
    ]
    with pytest.raises(FileExistsError):
        jobs.index_lines(spark, str(folder / "mixed"), str(tmp_path / "index"))
