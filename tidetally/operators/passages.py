"""Line ranges around search matches, merged where they overlap or are adjacent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_div
from tidetally.operators.ordering import SLICE, with_lookback, with_running_aggregates
from tidetally.operators.salting import join_salted

CONTEXT_LINES = 2
CELLS_PER_SLICE = 100_000


def extract_passages(
    matches: DataFrame,
    files: DataFrame,
    file_key: str,
    before: int = CONTEXT_LINES,
    after: int = CONTEXT_LINES,
    cells_per_slice: int = CELLS_PER_SLICE,
) -> DataFrame:
    """Merge ``matches`` (term_id, file, line_no) into (term_id, file, first_line, last_line, n_matches).

    Each match is extended by ``before`` and ``after`` context lines, clamped to the file's bounds. ``files``
    must be materialized and provide ``n_lines``. A term's overlapping or adjacent ranges form one passage.

    Lines are bucketed into cells small enough that all matches in a cell belong to the same passage, and
    each cell is aggregated to one row. Cells are then merged in slices, which spreads the work across
    tasks even when a term matches every line of a very large file.
    """
    if before < 0 or after < 0:
        raise ValueError("the lines of context cannot be fewer than none")
    keys = ["term_id", file_key]
    max_gap = before + after + 1
    first_match = F.col("first_match")
    cells = matches.groupBy(
        *keys, floor_div(F.col("line_no"), max_gap + 1).alias("cell")
    ).agg(
        F.min("line_no").alias("first_match"),
        F.max("line_no").alias("last_match"),
        F.count("*").alias("n"),
    )

    def mark_passage_start(window: WindowSpec) -> dict[str, Column]:
        is_continuation = first_match - F.lag("last_match").over(window) <= max_gap
        return {"opening": F.when(is_continuation, None).otherwise(first_match)}

    sliced = cells.withColumn(SLICE, floor_div(F.col("cell"), cells_per_slice))
    labeled = with_running_aggregates(
        with_lookback(sliced, keys, ["cell"], 1, mark_passage_start),
        keys,
        ["cell"],
        {"opening": F.max},
    )
    merged = labeled.groupBy(*keys, "opening").agg(
        F.max("last_match").alias("closing"), F.sum("n").alias("n_matches")
    )
    file_lengths = files.select(file_key, "n_lines", F.col("n_lines").alias("file_end"))
    return join_salted(
        merged, file_lengths, [file_key], "n_lines", ["term_id", "opening"]
    ).select(
        *keys,
        F.greatest(F.col("opening") - before, F.lit(1)).alias("first_line"),
        F.least(F.col("closing") + after, "file_end").alias("last_line"),
        "n_matches",
    )
