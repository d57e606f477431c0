"""Incremental processing of stored messages from a consumer's committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.functions.periods import Timing
from tidetally.operators import consumers
from tidetally.operators.activity import count_hosts
from tidetally.sinks.tables import ReleaseTable
from tidetally.sources.tables import COMMITS_SCHEMA
from tidetally.storage import SharedPath, materialize

_COUNTS_SCHEMA = "batch_end BIGINT, host STRING, n BIGINT"


def catch_up_host_counts(
    messages: DataFrame,
    commits: DataFrame,
    job_name: str,
    output_dir: str,
    timing: Timing = Timing(),
) -> DataFrame:
    """Count unread messages per host and batch, commit the new offsets and return the counts.

    Each run atomically adds ``run=<n>/counts`` and ``run=<n>/commits`` to ``output_dir``, so offsets are
    never committed without their counts. The next run resumes from the committed offsets.
    """
    spark = messages.sparkSession
    root = SharedPath(spark, output_dir)
    run_ids = root.numbers("run")
    if run_ids:
        commits = ReleaseTable(root).read(
            COMMITS_SCHEMA, [f"run={run_ids[-1]}/commits"]
        )
    target = root / f"run={max(run_ids, default=0) + 1}"

    with root.workspace() as staging_dir:
        offset_ranges = materialize(
            consumers.get_unread_ranges(messages, commits, job_name),
            staging_dir / "ranges",
        )
        counts = count_hosts(
            consumers.filter_by_offset_ranges(messages, offset_ranges), timing.batch
        )
        counts.write.parquet(str(staging_dir / "run/counts"))
        updated_offsets = offset_ranges.select(
            F.lit(job_name).alias("job_name"),
            *consumers.PARTITION_KEY,
            F.col("to_offset").alias("next_offset"),
        )
        unchanged_offsets = consumers.get_committed_offsets(
            commits.filter(F.col("job_name") == job_name)
        ).join(offset_ranges, consumers.PARTITION_KEY, "left_anti")
        new_commits = updated_offsets.unionByName(unchanged_offsets).withColumn(
            "committed_at", F.current_timestamp()
        )
        new_commits.write.parquet(str(staging_dir / "run/commits"))
        (staging_dir / "run").rename(target)
    return spark.read.schema(_COUNTS_SCHEMA).parquet(str(target / "counts"))
