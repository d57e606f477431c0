"""Prefix filtering for exact set similarity joins, using each set's rarest shingles.

With shingles sorted by ascending frequency, two similar sets must share a shingle within a short prefix
of each, and an even shorter prefix of the smaller set (Xiao, Wang, Lin and Yu, 2008). Texts that share
boilerplate but have enough unique content therefore never become candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_div
from tidetally.operators.salting import join_salted
from tidetally.storage import materialize


def find_candidate_groups(node_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return (head, node) candidate groups such that any two similar sets share a group.

    ``node_sets`` is the materialized output of ``build_node_sets``. Two sets are similar if their Jaccard
    similarity is at least ``threshold_pct`` percent. Each group is identified by its ``head``, a member
    with few unique shingles. A node may belong to several groups or to none.
    """
    postings = node_sets.select("node", F.explode("shingles").alias("shingle"))
    counts = materialize(
        postings.groupBy("shingle").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )
    shared_postings = join_salted(
        postings, counts.withColumn("holders", F.col("n")), ["shingle"], "n", ["node"]
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    sorted_sets = (
        shared_postings.repartition("node")
        .groupBy("node")
        .agg(by_frequency.alias("shared"))
    )
    n_unique = F.col("n_shingles") - F.size("shared")

    def prefix_length(numerator: int, denominator: int) -> Column:
        """Count the shared shingles in the prefix, given the fraction of a set that may precede the first match."""
        return (
            floor_div(F.col("n_shingles") * numerator, denominator) + 1 - n_unique
        ).cast("int")

    probe_length = prefix_length(100 - threshold_pct, 100)
    index_length = prefix_length(100 - threshold_pct, 100 + threshold_pct)
    candidates = sorted_sets.join(
        node_sets.select("node", "n_shingles"), "node"
    ).filter(probe_length > 0)
    prefixes = candidates.select(
        "node",
        n_unique.alias("own"),
        index_length.alias("leads"),
        F.slice("shared", 1, probe_length).alias("early"),
    )
    prefix_postings = materialize(prefixes).select(
        "node", "own", "leads", F.posexplode("early").alias("place", "shingle")
    )

    head = F.min(F.when(F.col("place") < F.col("leads"), F.struct("own", "node")))[
        "node"
    ]
    heads = prefix_postings.groupBy("shingle").agg(
        head.alias("head"), F.count("*").alias("n")
    )
    groups = materialize(heads.filter(F.col("head").isNotNull() & (F.col("n") > 1)))
    return (
        join_salted(prefix_postings, groups, ["shingle"], "n", ["node"])
        .select("head", "node")
        .distinct()
    )
