"""A many-to-one join that salts hot keys based on precomputed row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.storage import get_shuffle_partitions, fits_broadcast_threshold

# Salt buckets are this many times smaller than an average partition, so the load balances across tasks.
_SALTS_PER_TASK = 16
_MIN_ROWS_PER_SALT = 16


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    count_col: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to the materialized ``lookup``, which has one row per key. ``how`` is inner or left.

    The lookup's ``count_col`` gives the row count for each key and is dropped from the result. A key
    larger than 1/16 of an average partition is salted by a hash of ``salt_cols``, and its lookup row is
    replicated for each salt. Fewer than 16 keys per partition can be that large, which bounds the
    broadcast list of hot keys. Unlike adaptive query execution, this measures rows rather than
    compressed bytes, and it also splits identical rows that come from different input partitions.
    Salting is skipped if the lookup is small enough to broadcast, since ``df`` is then not shuffled.
    """
    if fits_broadcast_threshold(lookup):
        return df.join(lookup.drop(count_col), list(on), how)
    n_buckets = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    rows_per_salt = lookup.agg(
        F.greatest(F.sum(count_col) / n_buckets, F.lit(_MIN_ROWS_PER_SALT))
    ).scalar()
    n_salts = F.col("_ways")
    with_salt_counts = lookup.withColumn(
        "_ways", F.greatest(F.ceil(F.col(count_col) / rows_per_salt), F.lit(1))
    ).drop(count_col)
    hot_keys = with_salt_counts.filter(n_salts > 1).select(*on, n_salts)

    salt = F.pmod(
        F.xxhash64(*salt_cols, F.spark_partition_id()), F.coalesce(n_salts, F.lit(1))
    )
    salted = (
        df.join(F.broadcast(hot_keys), list(on), "left")
        .withColumn("_salt", salt)
        .drop("_ways")
    )
    replicated = with_salt_counts.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    ).drop("_ways")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
