"""Test passage extraction around matches against a line-by-line reference implementation."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, collect_sorted
from tidetally.cli import build_parser
from tidetally.operators.passages import extract_passages
from tidetally.sources.large_files import fetch_lines

LENGTHS = {1: 300, 2: 7, 3: 1}
# Fraction of lines that match each term.
DENSITIES = {1: 1.0, 2: 0.3, 3: 0.05}


def expected_passages(
    matches: list[int], n_lines: int, before: int, after: int
) -> list[tuple]:
    included_lines = {
        line for match in matches for line in range(match - before, match + after + 1)
    }
    runs = [
        list(run)
        for is_included, run in groupby(
            range(1, n_lines + 1), included_lines.__contains__
        )
        if is_included
    ]
    return [(run[0], run[-1], len(set(run) & set(matches))) for run in runs]


@pytest.mark.parametrize("name", ["0 0", "2 2", "0 5", "400 1"])
def test_passages_merge_contiguous_match_and_context_lines(
    as_if_large, side_by_side, request, name
):
    def check(name):
        before, after = map(int, name.split())
        rand = random.Random(name).random
        matched_lines = {
            (term_id, file_id): [
                line for line in range(1, n_lines + 1) if rand() < density
            ]
            for term_id, density in DENSITIES.items()
            for file_id, n_lines in LENGTHS.items()
        }
        rows = [(*key, line) for key, lines in matched_lines.items() for line in lines]
        matches_df = create_df(
            as_if_large, rows, "term_id BIGINT, file_id BIGINT, line_no BIGINT"
        )
        files_df = create_df(
            as_if_large, list(LENGTHS.items()), "file_id BIGINT, n_lines BIGINT"
        )
        expected = [
            (term_id, file_id, *passage)
            for (term_id, file_id), lines in matched_lines.items()
            for passage in expected_passages(lines, LENGTHS[file_id], before, after)
        ]
        assert_rows_equal(
            collect_sorted(
                extract_passages(
                    matches_df, files_df, "file_id", before, after, cells_per_slice=3
                )
            ),
            expected,
        )

    side_by_side(request, check)


def test_search_files_command_outputs_counts_passages_and_matches(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    output_dir = tmp_path / "found"
    logs_dir.mkdir()
    # Synthetic log lines.
    (logs_dir / "a").write_bytes(b"disk full\r\nfine\rfine\nfine\nslow disk\nfine")
    (logs_dir / "b").write_bytes("fine\ncafé full\n".encode())
    (tmp_path / "terms").write_bytes("disk\n\nfull\ncafé\nabsent\n".encode())
    argv = [
        "search-files",
        str(logs_dir),
        str(tmp_path / "terms"),
        str(output_dir),
        "--before",
        "0",
        "--after",
        "2",
    ]
    args = vars(build_parser().parse_args(argv))
    del args["name"]
    counts_df = args.pop("command")(spark, **args)

    assert_rows_equal(
        collect_sorted(counts_df),
        [(1, "disk", 2, 1), (3, "full", 2, 2), (4, "café", 1, 1), (5, "absent", 0, 0)],
    )
    passages_df = spark.read.parquet(str(output_dir / "passages")).withColumn(
        "path", F.substring_index("path", "/", -1)
    )
    expected = [
        (1, "a", 1, 3, 1),
        (1, "a", 5, 6, 1),
        (3, "a", 1, 3, 1),
        (3, "b", 2, 2, 1),
        (4, "b", 2, 2, 1),
    ]
    assert_rows_equal(collect_sorted(passages_df), expected)
    disk_lines_df = fetch_lines(
        spark.read.parquet(str(output_dir / "matches")).filter(F.col("term_id") == 1)
    )
    assert_rows_equal(
        collect_sorted(disk_lines_df.drop("path")), [(1, "disk full"), (5, "slow disk")]
    )
