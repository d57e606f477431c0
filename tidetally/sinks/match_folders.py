"""Sink that writes matching lines as plain text, partitioned by search literal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.storage import SharedPath


def write_matches(matches: DataFrame, path: str) -> DataFrame:
    """Write (needle, file_id, line_no, line) rows to a new folder and read them back.

    Each ``needle=<literal>`` partition contains unquoted ``file_id<TAB>line_no<TAB>line`` lines.
    """
    spark = matches.sparkSession
    tsv_line = F.concat_ws("\t", "file_id", "line_no", "line")
    matches.select("needle", tsv_line).write.partitionBy("needle").text(path)
    if not SharedPath(spark, path).names():
        return matches.select("needle", "file_id", "line_no", "line").limit(0)
    fields = F.split("value", "\t", 3)
    stored = spark.read.schema("value STRING, needle STRING").text(path)
    return stored.select(
        "needle",
        fields[0].cast("bigint").alias("file_id"),
        fields[1].cast("bigint").alias("line_no"),
        fields[2].alias("line"),
    )
