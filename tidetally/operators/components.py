"""Connected components of a graph of any diameter."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.storage import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for each node connected to another node by an edge (a, b).

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each pass labels every node
    with the lowest-hash node it is known to be connected to, then merges nodes that share a label.
    This removes a constant fraction of the nodes, so even a long chain needs only a logarithmic
    number of passes, each smaller than the last. A component's ID is one of its nodes. Each task
    processes about ``edges_per_task`` edges; larger values contract more of the graph per pass.
    """
    label_mappings = []
    edges = materialize(_to_undirected(edges))
    n_edges = edges.count()
    for seed in count():
        label_mapping = materialize(
            _find_min_labels(
                edges.coalesce(n_edges // edges_per_task + 1), seed, edges_per_task
            )
        )
        label_mappings.append(label_mapping)
        edges = materialize(
            _to_undirected(
                _relabel_edges(
                    _relabel_edges(edges, "a", label_mapping), "b", label_mapping
                )
            )
        )
        if not (n_edges := edges.count()):
            break

    # Compose the mappings in reverse order so that only the final join is as large as the graph.
    components = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        final_labels = components.toDF("name", "final")
        components = label_mapping.join(final_labels, "name", "left").select(
            "node", F.coalesce("final", "name").alias("name")
        )
    return components.withColumnRenamed("name", "component")


def _to_undirected(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized.filter(F.col("a") != F.col("b")).distinct()


def find_min_reachable(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable via the edges (a, b) for each node from 0 to ``n_nodes`` - 1."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _find_min_labels(edges: DataFrame, seed: int, run_edges: int) -> DataFrame:
    """Return (node, name), labelling each node with the lowest-hash node reachable within any one edge chunk.

    Traversing a task's edges in chunks of about ``run_edges`` needs no shuffle and only bounded memory,
    and it avoids a long tail of passes over a nearly contracted graph.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    candidate_labels = ranked.mapInArrow(
        partial(_propose_labels, run_edges),
        f"node {node_type}, rank BIGINT, name {node_type}",
    )
    return candidate_labels.groupBy("node").agg(
        F.min(F.struct("rank", "name")).getField("name").alias("name")
    )


def _propose_labels(
    run_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= run_edges:
            yield _contract_edges(pa.concat_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    ranks = ranks[rank_order]
    roots = find_min_reachable(
        *np.argsort(rank_order)[codes].reshape(2, -1), len(nodes)
    )
    return pa.record_batch(
        {"node": nodes, "rank": ranks[roots], "name": nodes.take(roots)}
    )


def _relabel_edges(
    edges: DataFrame, endpoint: str, label_mapping: DataFrame
) -> DataFrame:
    return (
        edges.join(label_mapping.toDF(endpoint, "name"), endpoint)
        .drop(endpoint)
        .withColumnRenamed("name", endpoint)
    )
