"""Prefix trie over conversation turns, built by van Emde Boas recursion.

A forest of height h is split at depth h / 2. Each prefix that reaches the split gets a node ID, which
becomes the root of the turns below it. The upper tries and lower forests then all have height h / 2 and
are built in one recursive call. Finally, each lower forest's totals are propagated to its ancestors. This
takes log n levels if the longest conversation has n turns; short conversations enter only the last levels.

Conversations are never collected into a single row. A prefix's node ID is the XOR of a randomly seeded
128-bit hash of each (depth, turn) pair, so it can be computed from partial results in any grouping.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_to
from tidetally.llm.columns import sanitize_text, word_count
from tidetally.operators.ordering import assign_range_slices, with_running_aggregates
from tidetally.operators.salting import join_salted
from tidetally.storage import materialize

_HASH_LANES = ("high", "low")
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")
# Maximum turns per join block, so that a long conversation is spread over several join keys.
_BLOCK = 4_096
_TIEBREAK_CHARS = 64


class _Forest(NamedTuple):
    # (conv_id, depth, length, n_words, node, parent) for the root and each turn of each conversation.
    paths: DataFrame
    nodes: DataFrame
    # Partial aggregates (node, parent, depth, a member's conv_id, *totals) that sum to each node's totals.
    shares: DataFrame


def order_turns(conversations: DataFrame) -> DataFrame:
    """Number the (conv_id, turn, role, text) rows and return materialized (conv_id, depth, digest, n_words).

    ``depth`` is 1-based and ordered by ``turn``, nulls first. Ties are broken by role, then text prefix,
    then the digest of the role and full text. Duplicate rows count as separate turns. A null role or text
    is treated as empty. Rows with a null conv_id are dropped, as are any extra columns.
    """
    role = sanitize_text("role")
    text = sanitize_text()
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(_TIEBREAK_CHARS)).alias("opening"),
        _turn_digest().alias("digest"),
        F.spark_partition_id().alias("origin"),
        word_count(text).alias("n_words"),
    )
    sort_columns = ["turn", "role", "opening", "digest", "origin"]
    sliced = assign_range_slices(
        materialize(turns), "conv_id", *sort_columns
    ).withColumn("depth", F.lit(1))
    numbered = with_running_aggregates(
        sliced, ["conv_id"], sort_columns, {"depth": F.sum}
    )
    return materialize(numbered.select("conv_id", "depth", "digest", "n_words"))


@dataclass(frozen=True)
class PrefixTrie:
    """Trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    ``nodes`` holds the ``node`` and ``parent`` IDs (valid only within this trie), the minimum member
    ``conv_id``, ``depth``, ``n_convs``, ``n_children``, the subtree's ``n_leaves``, and the ``saved_tokens``
    from reading each turn of the subtree once rather than once per member. ``paths`` maps each conversation
    to its node at every depth, starting at 0. ``turns`` is the input the trie was built from.
    """

    nodes: DataFrame
    paths: DataFrame
    turns: DataFrame

    def with_parents(self) -> DataFrame:
        """Return the nodes with a ``parent_conv_id`` column, which is null for the root."""
        parents = self.nodes.filter(F.col("n_children") > 0).select(
            "node", "conv_id", "n_children"
        )
        parent_lookup = parents.toDF("parent", "parent_conv_id", "n")
        return join_salted(
            self.nodes, parent_lookup, ["parent"], "n", ["conv_id"], "left"
        )

    def ends(self) -> DataFrame:
        """Return (node, conv_id) for each conversation's terminal node. Identical conversations share one."""
        return self.paths.filter(F.col("depth") == F.col("length")).select(
            "node", "conv_id"
        )

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Return non-root nodes with the ``role`` and ``text`` of their last turn, looked up in ``conversations``.

        Together with ``ends``, this represents the full corpus with each shared turn stored once. A null role
        or text is treated as empty.
        """
        turn = F.struct(
            sanitize_text("role").alias("role"), sanitize_text().alias("text")
        )
        texts = conversations.groupBy(_turn_digest().alias("digest")).agg(
            F.first(turn).alias("turn")
        )
        node_digests = materialize(
            self.nodes.join(
                self.turns.select("conv_id", "depth", "digest"), ["conv_id", "depth"]
            )
        )
        text_lookup = materialize(
            texts.join(
                node_digests.groupBy("digest").agg(F.count("*").alias("n")), "digest"
            )
        )
        return join_salted(node_digests, text_lookup, ["digest"], "n", ["node"]).select(
            *self.nodes.columns, "turn.*"
        )

    def repeated_openings(self) -> DataFrame:
        """Return (conv_id, n_turns, repeated_turns, repeated_words, repeats) for each conversation.

        The first ``repeated_turns`` turns duplicate the prefix of a conversation with a smaller ID. ``repeats``
        is the smallest such ID, or null if there is none. Masking these turns trains on every node exactly once.
        """
        shared_nodes = self.nodes.filter((F.col("n_convs") > 1) & (F.col("depth") > 0))
        first_members = shared_nodes.select(
            "node", F.col("conv_id").alias("first"), "n_convs"
        )
        steps = join_salted(
            self.paths.filter(F.col("depth") > 0),
            first_members,
            ["node"],
            "n_convs",
            ["conv_id"],
        )
        duplicates = steps.filter(F.col("first") < F.col("conv_id"))
        with_roots = duplicates.unionByName(
            self.paths.filter(F.col("depth") == 0), allowMissingColumns=True
        )
        return with_roots.groupBy("conv_id").agg(
            F.max("length").alias("n_turns"),
            F.max("depth").alias("repeated_turns"),
            F.sum("n_words").alias("repeated_words"),
            # A node's members are a subset of its parent's, so the minimum conv_id never decreases with depth.
            F.max("first").alias("repeats"),
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from the output of ``order_turns``. The root represents the empty prefix.

    ``conversations`` may supply additional conv_ids that have no turns. Identical conversations share all
    their nodes, and texts are compared in full regardless of length. Empty input yields no nodes, not even a root.
    """
    depths = turns.select("conv_id", "depth")
    if conversations is not None:
        depths = depths.union(
            conversations.select(F.col("conv_id").cast("bigint"), F.lit(0)).dropna()
        )
    lengths = materialize(depths.groupBy("conv_id").agg(F.max("depth").alias("length")))
    max_length = lengths.agg(F.max("length")).first()[0] or 1

    # Use fresh random seeds so that adversarial input cannot force a node ID collision.
    seeds = {lane: random.SystemRandom().getrandbits(63) for lane in _HASH_LANES}
    turn_hash = _node_id(lambda lane: F.xxhash64(F.lit(seeds[lane]), "depth", "digest"))
    with_lengths = join_salted(
        turns, lengths.withColumn("n", F.col("length")), ["conv_id"], "n", ["depth"]
    )
    steps = materialize(
        with_lengths.select(
            "conv_id",
            "depth",
            "length",
            "n_words",
            turn_hash.alias("mark"),
            _root_id("top"),
        )
    )
    forest = _build_forest(
        steps.limit(0), steps, lengths, 1 << (max_length - 1).bit_length()
    )

    first_turns = forest.shares.filter(F.col("depth") == 1)
    partials = [
        forest.nodes.drop(*_TOTAL_COLUMNS),
        forest.shares.select("node", *_TOTAL_COLUMNS),
        first_turns.select(F.col("parent").alias("node"), *_TOTAL_COLUMNS),
        forest.nodes.filter(F.col("depth") > 0).select(
            F.col("parent").alias("node"), F.lit(True).alias("is_child")
        ),
    ]
    nodes = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partials)
        .groupBy("node")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("parent", "conv_id", "depth", "n_convs")
            ),
            F.count("is_child").alias("n_children"),
            *_sum_totals(),
        )
    )
    return PrefixTrie(materialize(nodes), forest.paths, turns)


def _build_forest(
    split_steps: DataFrame, uncut: DataFrame, lengths: DataFrame, height: int
) -> _Forest:
    """Build a forest with each segment of ``height`` turns rooted at its ``top`` and totals computed per segment.

    ``split_steps`` holds the turns of conversations longer than ``height``. ``uncut`` holds all turns, with
    ``top`` still set to the trie's root.
    """
    half_height = height // 2
    steps = split_steps.unionByName(
        uncut.filter(F.col("length").between(half_height + 1, height))
    )
    if height == 1:
        return _build_single_turn_forest(steps, lengths)
    return _merge_forests(
        _build_forest(
            materialize(_split_steps(steps, half_height)), uncut, lengths, half_height
        ),
        half_height,
    )


def _split_steps(steps: DataFrame, half_height: int) -> DataFrame:
    """Split each segment in two, re-rooting the lower half at the node ID of the prefix that ends at the split."""
    split_depth = floor_to(F.col("depth") - 1, 2 * half_height) + half_height
    upper = steps.filter(F.col("depth") <= split_depth)
    lower = steps.filter(F.col("depth") > split_depth)
    prefix_id = _node_id(
        lambda lane: F.max(f"top.{lane}").bitwiseXOR(F.bit_xor(f"mark.{lane}"))
    )
    roots = (
        upper.filter(F.col("length") > split_depth)
        .groupBy("conv_id", split_depth.alias("cut"))
        .agg(prefix_id.alias("top"))
    )
    return upper.unionByName(_join_half(lower.drop("top"), roots, "cut", half_height))


def _build_single_turn_forest(steps: DataFrame, lengths: DataFrame) -> _Forest:
    node_id = _node_id(
        lambda lane: F.col(f"top.{lane}").bitwiseXOR(F.col(f"mark.{lane}"))
    )
    turn_rows = steps.select(
        "conv_id",
        "depth",
        "length",
        "n_words",
        node_id.alias("node"),
        F.col("top").alias("parent"),
    )
    root_rows = lengths.select(
        "*", F.lit(0).alias("depth"), F.lit(0).alias("n_words"), _root_id("node")
    )
    paths = turn_rows.unionByName(root_rows, allowMissingColumns=True)
    nodes = paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        (F.max("length") == F.col("depth")).cast("bigint").alias("n_leaves"),
        ((F.count("*") - 1) * F.max("n_words")).alias("saved_tokens"),
    )
    nodes = materialize(nodes)
    return _Forest(paths, nodes, nodes.drop("n_convs"))


def _merge_forests(forest: _Forest, half_height: int) -> _Forest:
    """Propagate each lower forest's totals to its ancestors in the upper half, along one member's path."""
    lower_roots = forest.shares.filter(
        (F.col("depth") - 1) % (2 * half_height) == half_height
    )
    by_parent = lower_roots.groupBy(
        "parent", (F.col("depth") - 1 - half_height).alias("start")
    )
    totals = by_parent.agg(F.min("conv_id").alias("conv_id"), *_sum_totals()).drop(
        "parent"
    )
    ancestors = _join_half(
        forest.paths.filter(F.col("length") > half_height), totals, "start", half_height
    )
    increments = ancestors.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *_sum_totals()
    )
    return forest._replace(shares=forest.shares.unionByName(materialize(increments)))


def _join_half(
    steps: DataFrame, lookup: DataFrame, start_col: str, half_height: int
) -> DataFrame:
    """Range-join each lookup row to its conversation's ``half_height`` steps after the depth in ``start_col``."""
    block_size = min(half_height, _BLOCK)
    blocks = F.explode(
        F.sequence(start_col, F.col(start_col) + (half_height - 1), F.lit(block_size))
    )
    with_blocks = steps.withColumn("block", floor_to(F.col("depth") - 1, block_size))
    return with_blocks.join(
        lookup.withColumn("block", blocks), ["conv_id", "block"]
    ).drop("block", start_col)


def _turn_digest() -> Column:
    role = sanitize_text("role")
    return F.unhex(
        F.left(
            F.sha2(F.concat_ws(":", F.length(role), role, sanitize_text()), 256),
            F.lit(32),
        )
    )


def _node_id(lane_value: Callable[[str], Column]) -> Column:
    return F.struct(*(lane_value(lane).alias(lane) for lane in _HASH_LANES))


def _root_id(alias: str) -> Column:
    return _node_id(lambda _: F.lit(0).cast("bigint")).alias(alias)


def _sum_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
