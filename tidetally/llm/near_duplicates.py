"""Near-duplicate detection using HyperMinHash, with exact verification on full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Nodes that match on a band of registers share an LSH bucket. Each node is compared only with the most
   frequent representative of its buckets, which connects a group of near-duplicates in linear time.
3. Nodes in buckets that still span multiple components are regrouped by their rarest shingles. This loses no
   edges and separates texts that share only boilerplate. Each node is compared with its new representative.
4. Groups that still span multiple components are compared pairwise, in tiles of bounded size. Each task
   emits only the components it merged, never the individual pairs.

Each comparison estimates Jaccard similarity from the registers and, if the estimate is near or above the
threshold, verifies it on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.llm import hyperminhash
from tidetally.llm.arrays import Ragged, split_batches, slices_by_size
from tidetally.llm.columns import document_key, sanitize_text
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

_PAIRS_PER_BATCH = 8_000
# When sizing tiles, this many shingles count as one additional node.
_SHINGLES_PER_NODE = 2_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents match if the
    Jaccard similarity of their sets of ``shingle_words``-word shingles is at least ``percent`` percent.
    LSH banding misses a pair exactly at the threshold with probability at most ``miss``, and the sketch
    filter rejects it only if its estimate is more than ``deviations`` standard deviations too low.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-5
    deviations: float = 5.0
    tile_nodes: int = 512


def duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    ``component_id`` is the smallest doc_id in the connected component, and ``kept`` is true when that is the
    row's own doc_id. A text shorter than one shingle counts as a single shingle; a null or blank text has
    none and matches nothing. Texts are never truncated. Duplicate input rows each produce an output row. A
    null doc_id is used as the component_id only if the group has no other id. Other columns are ignored,
    regardless of name. Empty input produces empty output.
    """
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    return _assign_groups(texts, config).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep the first document of each near-duplicate group, preserving all columns regardless of name.

    Rows with the same doc_id and text are deduplicated. ``uncut`` optionally provides (doc_id, text, uncut_text)
    for shortened documents, which are also dropped if their original text was a near-duplicate.
    """

    def select_text_version(
        rows: DataFrame, text_column: str, version_tag: Column
    ) -> DataFrame:
        return rows.select(
            document_key().withField("uncut", version_tag).alias("key"),
            sanitize_text(text_column).alias("text"),
        )

    texts = select_text_version(docs, "text", F.lit(None).cast("bigint"))
    if uncut is not None:
        texts = texts.union(
            select_text_version(uncut, "uncut_text", F.xxhash64("uncut_text"))
        )
    by_key = _assign_groups(texts, config).groupBy(
        F.col("key").dropFields("uncut").alias("document")
    )
    keep_flags = by_key.agg(
        F.bool_and("kept"), F.count_if(F.col("key.uncut").isNull())
    ).toDF("key", "kept", "rows")
    affected_keys = materialize(
        keep_flags.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), document_key().alias("key"))
    retained_docs = keyed_docs.join(broadcast_if_few(affected_keys), "key", "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        deduplicated_docs = keyed_docs.join(
            broadcast_if_few(duplicate_keys), "key", "left_semi"
        ).dropDuplicates(["key"])
        retained_docs = retained_docs.unionByName(deduplicated_docs)
    return retained_docs.select("doc.*")


def _assign_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    schema = f"key {texts.schema['key'].dataType.simpleString()}, n_shingles BIGINT, digest BINARY, registers BINARY"
    nodes = Nodes.of(
        texts.mapInArrow(partial(_compute_sketches, config.shingle_words), schema)
    )
    labelled_docs = nodes.in_classes(_find_components(nodes.originals(), texts, config))
    return labelled_docs.withColumn(
        "kept", F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    )


def _find_components(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, component) for each node that matches at least one other node."""
    rows_per_band = hyperminhash.rows_per_band(config.percent / 100, config.miss)
    bands = sketches.select("node", "registers").mapInArrow(
        partial(_compute_band_keys, rows_per_band), "bucket BIGINT, node BIGINT"
    )
    bucket_stats = bands.groupBy("bucket").agg(
        F.min("node").alias("head"), F.count("*").alias("nodes")
    )
    shared_buckets = materialize(bucket_stats.filter(F.col("nodes") > 1).drop("nodes"))
    members = materialize(bands.join(broadcast_if_few(shared_buckets), "bucket"))

    # Only nodes that share a bucket remain candidates. Fetch their texts once.
    candidate_sketches = materialize(
        sketches.join(members, "node", "left_semi").select(
            "key", "node", "n_shingles", "registers"
        )
    )
    candidate_texts = texts.join(
        broadcast_if_few(candidate_sketches.select("key", "node")), "key"
    ).dropDuplicates(["node"])
    node_texts = materialize(candidate_texts.select("node", "text"))
    candidate_sketches = candidate_sketches.drop("key")
    labels = _materialize_components(
        _link_to_representatives(members, candidate_sketches, node_texts, config)
    )

    unresolved_ids = broadcast_if_few(
        materialize(_filter_mixed_buckets(members, labels))
    )
    unresolved_nodes = materialize(
        node_texts.join(unresolved_ids, "node", "left_semi").join(
            candidate_sketches, "node"
        )
    )
    unresolved_texts = unresolved_nodes.select("node", "text")
    groups = materialize(
        find_candidate_groups(
            build_node_sets(unresolved_texts, config.shingle_words), config.percent
        )
    )
    labels = _materialize_components(
        labels.toDF("a", "b").union(
            _link_to_representatives(
                groups, unresolved_nodes.drop("text"), unresolved_texts, config
            )
        )
    )
    merge_edges = _merge_components_in_tiles(
        _with_component_labels(groups.toDF("bucket", "node"), labels),
        unresolved_nodes,
        config,
    )
    return _materialize_components(labels.toDF("a", "b").union(merge_edges))


def _materialize_components(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges))


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_mixed_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span more than one component."""
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    bucket_stats = (
        _with_component_labels(members, labels)
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), is_mixed)
    )
    mixed_buckets = materialize(bucket_stats.filter("is_mixed"))
    return (
        join_salted(members, mixed_buckets, ["bucket"], "n", ["node"])
        .select("node")
        .distinct()
    )


def _link_to_representatives(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    return _verify_pairs(
        _filter_candidate_pairs(
            _pair_with_top_representative(members), sketches, config
        ),
        texts,
        config,
    )


def _pair_with_top_representative(members: DataFrame) -> DataFrame:
    """Return pairs (a, b), where a is the most frequent representative of node b's buckets, excluding b."""
    pair_counts = (
        members.filter(F.col("node") != F.col("head")).groupBy("node", "head").count()
    )
    top_representatives = pair_counts.groupBy("node").agg(
        F.min(F.struct(-F.col("count"), "head")).alias("best")
    )
    return top_representatives.select(
        F.col("best.head").alias("a"), F.col("node").alias("b")
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for side in "ab":
        suffixed_nodes = nodes.toDF(
            *(side if name == "node" else f"{name}_{side}" for name in nodes.columns)
        )
        pairs = pairs.join(suffixed_nodes, side)
    return pairs


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = (_register_matrix(batch[f"registers_{side}"]) for side in "ab")
            sizes = (batch[f"n_shingles_{side}"].to_numpy() for side in "ab")
            yield batch.select(["a", "b"]).filter(
                _near_threshold(*registers, *sizes, config)
            )

    return _join_pair_nodes(pairs, sketches).mapInArrow(
        filter_batches, "a BIGINT, b BIGINT"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text_b", CHUNK_BYTES):
            shingle_sets = _encode_shingle_sets(
                pa.concat_arrays([batch["text_a"], batch["text_b"]]), config
            )
            left_idx = np.arange(len(batch))
            yield batch.select(["a", "b"]).filter(
                _meets_threshold(shingle_sets, left_idx, left_idx + len(batch), config)
            )

    return _join_pair_nodes(pairs, texts).mapInArrow(
        verify_batches, "a BIGINT, b BIGINT"
    )


def _merge_components_in_tiles(
    members: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (a, b) that merge components with a matching pair of nodes in the same bucket.

    ``members`` holds (bucket, node, component), and ``nodes`` holds their sketches and texts. The largest
    component of an oversized bucket gets dedicated tiles, which are never compared with each other.
    """
    weight = 1 + F.col("n_shingles") / _SHINGLES_PER_NODE
    weighted_members = materialize(
        members.join(nodes.select("node", weight.alias("weight")), "node")
    )
    component_weights = weighted_members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.sum("weight").alias("total"),
        F.max(F.struct("weight", "component")).alias("main"),
    )
    pure_weight = F.when(
        F.col("total") > config.tile_nodes, F.col("main.weight")
    ).otherwise(0)

    def count_tiles(weight: Column) -> Column:
        return F.ceil(weight / config.tile_nodes)

    tile_layout = bucket_stats.filter(F.col("components") > 1).select(
        "bucket",
        F.col("main.component").alias("main"),
        count_tiles(F.col("total") - pure_weight).alias("mixed"),
        count_tiles(pure_weight).alias("pure"),
    )
    n_mixed_tiles = F.col("mixed")
    n_pure_tiles = F.col("pure")
    node_hash = F.xxhash64("node")
    in_pure_tile = (n_pure_tiles > 0) & (F.col("component") == F.col("main"))
    tiled_members = (
        weighted_members.join(tile_layout, "bucket")
        .join(nodes, "node")
        .select(
            "bucket",
            F.struct("component", *nodes.columns).alias("member"),
            F.when(in_pure_tile, n_mixed_tiles + F.pmod(node_hash, n_pure_tiles))
            .otherwise(F.pmod(node_hash, n_mixed_tiles))
            .alias("tile"),
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_pure_tile, n_mixed_tiles).otherwise(
                        n_mixed_tiles + n_pure_tiles
                    )
                    - 1,
                )
            ).alias("other"),
        )
    )
    tile, other_tile = F.col("tile"), F.col("other")
    tile_pairs = tiled_members.groupBy(
        "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
    ).agg(
        F.collect_list(F.when(tile <= other_tile, F.col("member"))).alias("left"),
        F.collect_list(F.when(tile > other_tile, F.col("member"))).alias("right"),
        F.max(tile == other_tile).alias("within"),
        F.sum("member.n_shingles").alias("shingles"),
    )

    def compute_merge_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                batch["shingles"].to_numpy(), CHUNK_BYTES // 8
            ):
                yield _compare_tile_pairs(batch[row_slice], config)

    return tile_pairs.select("left", "right", "within", "shingles").mapInArrow(
        compute_merge_edges, "a BIGINT, b BIGINT"
    )


def _compute_sketches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, "text", CHUNK_BYTES):
        shingle_sets = compute_shingle_sets(docs["text"], shingle_words)
        registers = hyperminhash.compute_registers(shingle_sets)
        packed_registers = Ragged.of_lengths(
            registers.ravel(), np.full(len(docs), hyperminhash.BUCKETS)
        ).as_binary()
        columns = [
            docs["key"],
            shingle_sets.lengths,
            compute_digests(shingle_sets),
            packed_registers,
        ]
        yield pa.record_batch(columns, ["key", "n_shingles", "digest", "registers"])


def _compute_band_keys(
    rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = hyperminhash.band_keys(_register_matrix(batch["registers"]), rows)
        yield pa.record_batch(
            {
                "bucket": keys.ravel(),
                "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
            }
        )


def _register_matrix(registers: pa.Array) -> np.ndarray:
    return (
        Ragged.of_bytes(registers)
        .values.view(np.uint16)
        .reshape(-1, hyperminhash.BUCKETS)
    )


def _near_threshold(
    registers_a: np.ndarray,
    registers_b: np.ndarray,
    n: np.ndarray,
    m: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return a mask of the pairs that could match, given their set sizes ``n`` and ``m`` and estimated similarity."""
    threshold = config.percent / 100
    similarity, n_buckets = hyperminhash.estimate_jaccard(
        registers_a, registers_b, n, m
    )
    error_margin = (
        config.deviations * np.sqrt(threshold * (1 - threshold) / n_buckets)
        + 1 / n_buckets
    )
    return (100 * np.minimum(n, m) >= config.percent * np.maximum(n, m)) & (
        similarity >= threshold - error_margin
    )


def _encode_shingle_sets(texts: pa.Array, config: SimilarityConfig) -> Ragged:
    shingle_sets = compute_shingle_sets(texts, config.shingle_words)
    return Ragged(
        pc.dictionary_encode(shingle_sets.values).indices.to_numpy(),
        shingle_sets.offsets,
    )


def _meets_threshold(
    shingle_sets: Ragged,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return a mask of the pairs whose exact Jaccard similarity meets the threshold. ``left_idx`` must be ascending."""
    rows = shingle_sets.rows()
    in_left_set = np.zeros(len(shingle_sets.values), bool)
    intersection_sizes = np.zeros(len(left_idx), np.int64)
    for left, start, count in zip(
        *np.unique(left_idx, return_index=True, return_counts=True), strict=True
    ):
        in_left_set[rows[left]] = True
        intersection_sizes[start : start + count] = [
            np.count_nonzero(in_left_set[rows[right]])
            for right in right_idx[start : start + count]
        ]
        in_left_set[rows[left]] = False
    return 100 * intersection_sizes >= config.percent * (
        shingle_sets.lengths[left_idx]
        + shingle_sets.lengths[right_idx]
        - intersection_sizes
    )


def _compare_tile_pairs(
    tile_pairs: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    left_sizes, right_sizes = (
        tile_pairs[side].value_lengths().to_numpy().astype(np.int64)
        for side in ("left", "right")
    )
    members = pa.RecordBatch.from_struct_array(
        pa.concat_arrays([tile_pairs["left"].flatten(), tile_pairs["right"].flatten()])
    )
    components, component_idx = np.unique(
        members["component"].to_numpy(), return_inverse=True
    )
    set_sizes = members["n_shingles"].to_numpy()
    registers = _register_matrix(members["registers"])
    shingle_sets = _encode_shingle_sets(members["text"], config)

    # Each left member is compared with a contiguous range: the right tile, or the rest of its own tile.
    tile_pair_idx = np.repeat(np.arange(len(tile_pairs)), left_sizes)
    member_idx = np.arange(len(tile_pair_idx))
    is_same_tile = tile_pairs["within"].to_numpy(zero_copy_only=False)[tile_pair_idx]
    range_ends = np.where(
        is_same_tile,
        np.cumsum(left_sizes)[tile_pair_idx],
        len(member_idx) + np.cumsum(right_sizes)[tile_pair_idx],
    )
    pair_counts = np.where(
        is_same_tile, range_ends - member_idx - 1, right_sizes[tile_pair_idx]
    )

    roots = np.arange(len(components))
    for row_slice in slices_by_size(pair_counts, _PAIRS_PER_BATCH):
        left_idx = np.repeat(member_idx[row_slice], pair_counts[row_slice])
        pairs = np.stack(
            [
                left_idx,
                np.arange(len(left_idx))
                + np.repeat(
                    range_ends[row_slice] - np.cumsum(pair_counts[row_slice]),
                    pair_counts[row_slice],
                ),
            ]
        )
        pairs = pairs[:, np.not_equal(*roots[component_idx[pairs]])]
        pairs = pairs[:, _near_threshold(*registers[pairs], *set_sizes[pairs], config)]
        pairs = pairs[:, _meets_threshold(shingle_sets, *pairs, config)]
        roots = find_min_reachable(*roots[component_idx[pairs]], len(roots))[roots]
    is_merged = roots != np.arange(len(roots))
    return pa.record_batch(
        {"a": components[is_merged], "b": components[roots[is_merged]]}
    )
