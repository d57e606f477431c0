"""Exact Jaccard similarity join of shingle sets, using recursive Voronoi partitioning.

Jaccard distance satisfies the triangle inequality. Each region selects a few pivots and computes every
member's exact distance to them, which finds the pivots' own matches. Other members are assigned to the cell
of their nearest pivot and replicated to each earlier cell whose pivot is at most twice the match radius
farther away. Two matching sets then always share a cell (Jacox and Samet, 2008), and each cell is joined
recursively as a new region. Spark partitions regions until they fit in a task, where recursion continues.

Only connected components are needed, so a region is finished once all its members are connected. A large
region that pivots cannot split or resolve is divided into tiles, and each pair of tiles becomes a region.

Unrelated texts are at distance 1 from every pivot, so the triangle inequality cannot separate them. The join
therefore starts from candidate groups that provably have no matches between them; see ``rare_shingles``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.llm.arrays import Ragged, split_batches
from tidetally.llm.columns import KEY_TYPE, document_key, sanitize_text
from tidetally.llm.rare_shingles import find_candidate_groups
from tidetally.llm.shingles import (
    CHUNK_BYTES,
    Nodes,
    compute_digests,
    build_node_sets,
    compute_shingle_sets,
)
from tidetally.operators.components import connected_components, find_min_reachable
from tidetally.operators.salting import join_salted
from tidetally.storage import broadcast_if_few, materialize

# Sets farther than this from every pivot go to a final outer cell, which has no pivot.
_OUTER_DISTANCE = 0.5
_FLOAT_TOLERANCE = 1e-9
# When sizing a region, a node's weight increases by 1 per this many shingles.
_SHINGLES_PER_NODE = 2_000
_WITNESS_BITS = 48
_UNPARTITIONED = -1


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings: sets of ``shingle_words``-word shingles match at a Jaccard similarity of ``percent``% or more.

    ``pivots`` (per region) and ``task_nodes`` (per tile) affect performance only, never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    pivots: int = 16
    task_nodes: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.pivots, self.task_nodes) <= 0
        ):
            raise ValueError(f"expected a percentage and positive counts: {self}")

    @property
    def radius(self) -> float:
        return 1 - self.percent / 100


def jaccard_components(
    docs: DataFrame, space: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, n_shingles, component_id) for each row of (doc_id, text).

    ``component_id`` is the smallest doc_id in the connected component; there are no false negatives. A text
    shorter than a shingle counts as one shingle. Null or blank texts have none and match nothing. Texts are
    never truncated, and the threshold is inclusive. Duplicate rows are preserved. A null doc_id is used as
    the component ID only if the component has no other ID. Other columns are ignored, regardless of name.
    Empty input produces empty output.
    """
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    schema = (
        f"key {KEY_TYPE}, n_shingles BIGINT, digest BINARY, witnesses ARRAY<BIGINT>"
    )
    nodes = Nodes.of(texts.mapInArrow(partial(_compute_sketches, space), schema))
    candidates = materialize(_prune_isolated_nodes(nodes.originals(), space))
    candidate_texts = texts.join(broadcast_if_few(candidates), "key").dropDuplicates(
        ["node"]
    )
    sets = build_node_sets(candidate_texts.select("node", "text"), space.shingle_words)
    edges = find_region_edges(
        find_candidate_groups(sets, space.percent).toDF("region", "node"), sets, space
    )
    components = nodes.in_classes(connected_components(edges))
    return components.select("key.doc_id", "n_shingles", "component_id")


def find_region_edges(
    regions: DataFrame, sets: DataFrame, space: JaccardJoinConfig
) -> DataFrame:
    """Return enough edges (a, b) to connect all matching nodes within each region.

    ``regions`` has rows of (region, node), and ``sets`` is the output of ``build_node_sets``.
    """
    weights = sets.select(
        "node", (1 + F.col("n_shingles") / _SHINGLES_PER_NODE).alias("weight")
    )
    members = regions.join(weights, "node").withColumns(
        {"label": F.col("node"), "allowance": F.lit(float("inf"))}
    )
    edges, leaves = [], []
    while True:
        members = materialize(members)
        oversized = materialize(_find_oversized_regions(members, space))
        if oversized.isEmpty():
            leaves.append(members.select("region", "node", "label"))
            break
        with_stats = join_salted(
            members.drop("allowance"), oversized, ["region"], "n", ["node"], "left"
        )
        leaves.append(
            with_stats.filter(F.col("total").isNull()).select("region", "node", "label")
        )
        leaves.append(
            _assign_tile_pairs(
                with_stats.filter(~F.col("divide") & (F.col("open") > 0)), space
            )
        )
        if oversized.filter("divide").isEmpty():
            break
        to_split = materialize(with_stats.filter("divide"))
        member_sets = materialize(
            sets.join(broadcast_if_few(to_split.select("node")), "node", "left_semi")
        )
        assignments = materialize(_assign_cells(to_split, member_sets, space))
        edges.append(
            assignments.select(F.col("node").alias("a"), F.col("linked").alias("b"))
        )
        members = _next_regions(
            assignments, connected_components(reduce(DataFrame.union, edges))
        )

    leaf_sets = sets.join(
        broadcast_if_few(materialize(reduce(DataFrame.union, leaves))), "node"
    ).repartition("region")
    grouped = leaf_sets.groupBy("region").agg(
        F.collect_list(F.struct("label", "shingles")).alias("members")
    )
    return reduce(
        DataFrame.union,
        edges,
        grouped.mapInArrow(partial(_join_leaves, space), "a BIGINT, b BIGINT"),
    )


def _compute_sketches(
    space: JaccardJoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sketch each set, sampling as ``witnesses`` its shingles in the lowest ``1.5 * radius`` of the hash range."""
    max_hash = np.uint64(min(int(1.5 * space.radius * 2**64), 2**64 - 1))
    for docs in split_batches(batches, "text", CHUNK_BYTES):
        sets = compute_shingle_sets(docs["text"], space.shingle_words)
        sample_indices = np.flatnonzero(sets.values <= max_hash)
        truncated_hashes = sets.values[sample_indices].view(np.int64) & (
            2**_WITNESS_BITS - 1
        )
        sampled_shingles = Ragged(
            truncated_hashes, np.searchsorted(sample_indices, sets.offsets)
        ).as_lists()
        columns = [docs["key"], sets.lengths, compute_digests(sets), sampled_shingles]
        yield pa.record_batch(columns, ["key", "n_shingles", "digest", "witnesses"])


def _prune_isolated_nodes(nodes: DataFrame, space: JaccardJoinConfig) -> DataFrame:
    """Return (key, node), dropping nodes with too many unshared sampled shingles to match any other node."""
    sampled_shingles = nodes.select("node", F.explode("witnesses").alias("shingle"))
    shingle_counts = sampled_shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unshared = (
        shingle_counts.filter(F.col("n") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    counted = (
        nodes.select("key", "node", "n_shingles")
        .join(unshared, "node", "left")
        .fillna(0, ["unshared"])
    )
    return counted.filter(
        100 * F.col("unshared") <= (100 - space.percent) * F.col("n_shingles")
    ).select("key", "node")


def _find_oversized_regions(members: DataFrame, space: JaccardJoinConfig) -> DataFrame:
    """Return regions too large for a task, with their largest component (``main``) and remaining weight (``open``).

    A region is split only if it has at most half of its parent's unresolved pairs, which bounds recursion depth.
    """
    components = members.groupBy("region", "allowance", "label").agg(
        F.sum("weight").alias("w"), F.count("*").alias("n")
    )
    regions = components.groupBy("region").agg(
        F.sum("n").alias("n"),
        F.sum("w").alias("total"),
        F.max(F.struct("w", "label"))["label"].alias("main"),
        (F.sum("w") - F.max("w")).alias("open"),
        F.min("allowance").alias("allowance"),
    )
    pairs = F.col("open") * F.col("total")
    stats = regions.withColumn(
        "divide", (pairs > 0) & (pairs <= F.col("allowance"))
    ).withColumn("allowance", pairs / 2)
    return stats.filter(F.col("total") > space.task_nodes)


def _tile_count(weight: Column, space: JaccardJoinConfig) -> Column:
    return F.ceil(weight / space.task_nodes)


def _assign_cells(
    members: DataFrame, sets: DataFrame, space: JaccardJoinConfig
) -> DataFrame:
    """Return each member with its Voronoi ``cells`` and a node it is ``linked`` to through its region's pivots."""
    node_hash = F.xxhash64("region", "node")
    n_tiles = _tile_count(F.col("total"), space)
    # An initial region's ID is that of a central member, which makes a good pivot.
    is_center = F.col("node") == F.col("region")
    pivot_candidates = members.filter((F.col("label") != F.col("main")) | is_center)
    buckets = pivot_candidates.groupBy(
        "region", "total", F.pmod(node_hash, F.lit(space.pivots)).alias("slot")
    )
    pivots = buckets.agg(
        F.min(F.struct(~is_center, node_hash, "node"))["node"].alias("node")
    ).join(sets, "node")
    replicated_pivots = pivots.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    tiled = members.withColumn("tile", F.pmod(node_hash, n_tiles)).join(sets, "node")

    def assign_tile_cells(tile: pa.Table, pivot_rows: pa.Table) -> pa.Table:
        combined = pa.concat_tables(
            [
                rows.select(["node", "shingles"])
                for rows in (pivot_rows.sort_by("node"), tile)
            ],
            promote_options="default",
        )
        ids = combined["node"].to_numpy()
        n_pivots = len(pivot_rows)
        distances, is_match = _pivot_distances(
            _dictionary_encode_shingles(combined["shingles"].combine_chunks()),
            np.arange(n_pivots),
            space,
        )
        roots = find_min_reachable(*np.nonzero(is_match), len(ids))
        cell_mask = np.column_stack(
            [np.ones(len(ids), bool), voronoi_cells(distances, space.radius)]
        )
        cell_mask[np.isin(ids, ids[:n_pivots])] = False
        cells = Ragged.of_lengths(
            np.nonzero(cell_mask)[1] + _UNPARTITIONED, cell_mask.sum(axis=1)
        ).as_lists()
        projected = tile.select(["region", "node", "weight", "allowance"])
        return projected.append_column("linked", [ids[roots][n_pivots:]]).append_column(
            "cells", cells[n_pivots:]
        )

    cogrouped = tiled.groupBy("region", "tile").cogroup(
        materialize(replicated_pivots).groupBy("region", "tile")
    )
    return cogrouped.applyInArrow(
        assign_tile_cells,
        "region BIGINT, node BIGINT, weight DOUBLE, allowance DOUBLE, linked BIGINT, cells ARRAY<BIGINT>",
    )


def _next_regions(measured: DataFrame, components: DataFrame) -> DataFrame:
    """Split each region into its overlapping cells if that reduces the pair count; otherwise only drop its pivots."""
    exploded = measured.withColumn("cell", F.explode("cells"))
    is_cell = F.col("cell") != _UNPARTITIONED
    sizes = exploded.groupBy("region", "cell").count()
    should_split = F.sum(F.when(is_cell, 1).otherwise(-1) * F.pow("count", 2)) < 0
    split_decisions = materialize(
        sizes.groupBy("region").agg(
            should_split.alias("pays"), F.sum("count").alias("n")
        )
    )
    members = join_salted(exploded, split_decisions, ["region"], "n", ["node"]).filter(
        is_cell == F.col("pays")
    )
    region = F.xxhash64("region", "cell").alias("region")
    label = F.coalesce("component", "node").alias("label")
    return members.join(components, "node", "left").select(
        region, "node", "weight", label, "allowance"
    )


def _assign_tile_pairs(members: DataFrame, space: JaccardJoinConfig) -> DataFrame:
    """Return (region, node, label) with one region per tile pair, skipping pairs within the largest component."""
    n_open_tiles = _tile_count(F.col("open"), space)
    n_main_tiles = _tile_count(F.col("total") - F.col("open"), space)
    in_main = F.col("label") == F.col("main")
    node_hash = F.xxhash64("node")
    tile = F.when(in_main, n_open_tiles + F.pmod(node_hash, n_main_tiles)).otherwise(
        F.pmod(node_hash, n_open_tiles)
    )
    paired = members.withColumn(
        "other",
        F.explode(
            F.sequence(
                F.lit(0), n_open_tiles + F.when(in_main, 0).otherwise(n_main_tiles) - 1
            )
        ),
    )
    pair_id = F.xxhash64("region", F.least(tile, "other"), F.greatest(tile, "other"))
    return paired.select(pair_id.alias("region"), "node", "label")


def _join_leaves(
    space: JaccardJoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for members in batch["members"]:
            labels, component_ids = np.unique(
                members.values.field("label").to_numpy(), return_inverse=True
            )
            roots = join_region(
                _dictionary_encode_shingles(members.values.field("shingles")),
                component_ids,
                space,
            )
            edges.append(
                np.stack([labels, labels[roots]])[:, roots != np.arange(len(roots))]
            )
        yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])


def join_region(
    sets: Ragged, component_ids: np.ndarray, space: JaccardJoinConfig
) -> np.ndarray:
    """Map each zero-based component ID to the smallest ID reachable through matches between ``sets``."""
    roots = np.arange(component_ids.max() + 1)
    regions = [np.arange(len(component_ids))]
    while regions and roots.any():
        members = regions.pop()
        member_roots = roots[component_ids[members]]
        pivot_candidates = np.flatnonzero(
            member_roots != np.bincount(member_roots).argmax()
        )
        if not len(pivot_candidates):
            continue
        pivots = pivot_candidates[:: -(-len(pivot_candidates) // space.pivots)]
        distances, is_match = _pivot_distances(sets.take(members), pivots, space)
        member_idx, pivot_idx = np.nonzero(is_match)
        roots = find_min_reachable(
            member_roots[member_idx], member_roots[pivots[pivot_idx]], len(roots)
        )[roots]

        non_pivots = np.delete(members, pivots)
        cells = [
            non_pivots[mask]
            for mask in voronoi_cells(
                np.delete(distances, pivots, axis=0), space.radius
            ).T
        ]
        should_split = sum(len(cell) ** 2 for cell in cells) < len(non_pivots) ** 2
        regions += [
            cell for cell in (cells if should_split else [non_pivots]) if len(cell) > 1
        ]
    return roots


def voronoi_cells(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a point-by-cell membership mask from pivot distances, with the outer cell as the last column.

    If x's home cell is i and x is within the radius of a point in an earlier cell j, then x is at most
    twice the radius farther from pivot j than from pivot i, and at most the radius beyond j's bound.
    """
    with_outer = np.column_stack([distances, np.full(len(distances), _OUTER_DISTANCE)])
    home_cell = with_outer.argmin(axis=1, keepdims=True)
    cell_ids = np.arange(with_outer.shape[1])
    max_distance = np.minimum(
        with_outer.min(axis=1, keepdims=True) + 2 * radius, _OUTER_DISTANCE + radius
    )
    return (cell_ids <= home_cell) & (with_outer <= max_distance + _FLOAT_TOLERANCE)


def _dictionary_encode_shingles(shingles: pa.Array) -> Ragged:
    sets = Ragged.of_lists(shingles)
    return Ragged(pc.dictionary_encode(sets.values).indices.to_numpy(), sets.offsets)


def _pivot_distances(
    sets: Ragged, pivots: np.ndarray, space: JaccardJoinConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard distances from all sets to those indexed by ``pivots``, and a mask of matching pairs."""
    in_pivot = np.zeros(sets.values.max() + 1, np.int32)
    intersections = np.empty((len(sets.lengths), len(pivots)), np.int64)
    for column, pivot in enumerate(pivots):
        pivot_shingles = sets.values[sets.offsets[pivot] : sets.offsets[pivot + 1]]
        in_pivot[pivot_shingles] = 1
        intersections[:, column] = np.add.reduceat(
            in_pivot.take(sets.values), sets.offsets[:-1], dtype=np.int32
        )
        in_pivot[pivot_shingles] = 0
    unions = sets.lengths[:, None] + sets.lengths[pivots] - intersections
    return 1 - intersections / unions, 100 * intersections >= space.percent * unions
