"""Approximate nearest neighbour search by inner product, using binary quantization (RaBitQ: Gao and Long, 2024).

Each vector is mean-centred, randomly rotated and stored as sign bits plus two scalars: one makes the
estimated inner product unbiased, and the other bounds its error. A search scans the packed codes twice,
using a per-byte lookup table of the query's partial sums. The first scan finds the top estimates, whose
exact scores set the threshold a neighbour must reach. The second selects the candidates whose upper
bound reaches that threshold, and only those are fetched and reranked by exact score.

Codes are partitioned into cells and queries into blocks, both by a hash of the id, so sizes stay balanced
however the vectors cluster. Each task processes one (cell, block) pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.llm.arrays import Ragged
from tidetally.operators.ordering import top_per_group
from tidetally.storage import materialize

# Target number of vector elements per cell or block.
VALUES_PER_CELL = 1 << 20

_QUERIES_PER_BATCH = 32
# Number of top estimates to score exactly per requested neighbour.
_PROBES_PER_NEIGHBOUR = 3
# Lookup table from a code byte to the eight signs it encodes.
_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    * 2
    - 1
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RESULT_DDL = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_CANDIDATE_DDL = "cell INT, block INT, vec_id BIGINT, marks BINARY"


@dataclass(frozen=True)
class Rotation:
    """The mean of the indexed vectors, and a matrix with orthonormal rows that maps them to one value per bit."""

    centre: np.ndarray
    matrix: np.ndarray

    @classmethod
    def drawn(cls, centre: np.ndarray, bits: int, seed: int) -> Rotation:
        gaussian = np.random.default_rng(seed).standard_normal((bits, len(centre)))
        return cls(centre, np.linalg.qr(gaussian)[0].T)

    @property
    def bits(self) -> int:
        return self.matrix.shape[1]

    def dense(self, vectors: pa.Array) -> np.ndarray:
        """Return the vectors as a dense matrix, zero-padded or truncated to the dimension of the centre."""
        truncated = Ragged.of_lists(pc.list_slice(vectors, 0, len(self.centre)))
        matrix = np.zeros((len(vectors), len(self.centre)))
        matrix[np.arange(len(self.centre)) < truncated.lengths[:, None]] = (
            truncated.values
        )
        return matrix

    def tails(self, vectors: pa.Array) -> np.ndarray:
        """Return the norm of each vector's elements beyond the dimension of the centre, which are not quantized."""
        tail_elements = Ragged.of_lists(pc.list_slice(vectors, len(self.centre)))
        return np.sqrt(
            np.bincount(
                tail_elements.owners(),
                tail_elements.values.astype(float) ** 2,
                len(vectors),
            )
        )

    def quantize(self, vectors: pa.Array) -> pa.Array:
        """Return (code, scale, error, tail), where ``scale * <signs, rotated q>`` is off by about ``error * |q|``."""
        rotated = (self.dense(vectors) - self.centre) @ self.matrix
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = squared_norms / np.where(l1_norms > 0, l1_norms, 1)
        error = np.sqrt(
            np.maximum(scale**2 * self.bits - squared_norms, 0) / (self.bits - 1)
        )
        codes = Ragged.of_lengths(
            np.packbits(rotated > 0, axis=1).ravel(),
            np.full(len(vectors), self.bits // 8),
        )
        columns = {
            "code": codes.as_binary(),
            "scale": scale,
            "error": error,
            "tail": self.tails(vectors),
        }
        return pa.record_batch(columns).to_struct_array()


@dataclass(frozen=True)
class BitIndex:
    """An index of materialized (vec_id, embedding) ``rows``, their binary ``codes``, and the rotation used."""

    rows: DataFrame
    codes: DataFrame
    rotation: Rotation

    @classmethod
    def build(cls, vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> BitIndex:
        """Index every (vec_id, embedding) row that passes ``get_valid_vectors``, without fitting on a sample.

        Codes cover the median vector dimension, so an unusually long vector widens only its own error bounds.
        """
        valid_vectors = materialize(get_valid_vectors(vectors))
        n_rows, median_dim = valid_vectors.agg(
            F.count("*"), F.median(F.size("embedding"))
        ).first()
        elements = valid_vectors.select(
            F.posexplode(F.slice("embedding", 1, int(median_dim or 1)))
        )
        sums = elements.groupBy("pos").agg(F.sum("col").alias("total")).toArrow()
        centre = (
            sums.sort_by("pos")["total"].to_numpy() / n_rows if n_rows else np.zeros(1)
        )
        rotation = Rotation.drawn(
            centre, 64 * -(-max(min_bits, len(centre)) // 64), seed
        )

        @F.arrow_udf("code BINARY, scale DOUBLE, error DOUBLE, tail DOUBLE")
        def quantize_udf(embeddings: pa.Array) -> pa.Array:
            return rotation.quantize(embeddings)

        quantized = valid_vectors.select(
            "vec_id",
            F.xxhash64("embedding").alias("digest"),
            quantize_udf("embedding").alias("bits"),
        )
        return cls(
            valid_vectors,
            materialize(quantized.select("vec_id", "digest", "bits.*")),
            rotation,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        deviations: float = 3.0,
        cell_numbers: int = VALUES_PER_CELL,
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for the top ``k`` neighbours found per valid (vec_id, embedding).

        A query never matches its own id. Scores are exact, in double precision, and ties go to the
        smaller id. A true neighbour is missed only if its estimate is more than ``deviations`` standard
        errors too low. A query with fewer than ``k`` candidates returns them all, or no rows if it has none.
        Other columns are ignored, regardless of name.
        """
        rotation = self.rotation
        rows_per_group = max(cell_numbers // len(self.rotation.centre), 1)
        # Only the first k + 1 copies of a vector can ever be returned; the extra one allows for a self-match.
        capped_codes = top_per_group(
            self.codes, ["digest", "code"], [F.col("vec_id")], k + 1, "copy"
        ).drop("digest", "copy")
        codes, exploded_cells = _assign_groups(
            materialize(capped_codes), "cell", rows_per_group
        )
        valid_queries, exploded_blocks = _assign_groups(
            materialize(get_valid_vectors(queries)), "block", rows_per_group
        )

        def apply_cogrouped(
            cell_rows: DataFrame, block_rows: DataFrame, func: Callable, schema: str
        ) -> DataFrame:
            replicated_queries = block_rows.select("*", exploded_cells)
            cogrouped = cell_rows.groupBy("cell", "block").cogroup(
                replicated_queries.groupBy("cell", "block")
            )
            return cogrouped.applyInArrow(
                lambda cell, block: func(cell, block.sort_by("vec_id"), rotation),
                schema,
            )

        def top_per_query(scores: DataFrame, n: int) -> DataFrame:
            return top_per_group(
                scores, ["query_id"], [F.desc("score"), F.col("vec_id")], n, "rank"
            )

        replicated_codes = codes.select("*", exploded_blocks)
        n_probes = _PROBES_PER_NEIGHBOUR * k
        top_estimates = top_per_query(
            apply_cogrouped(
                replicated_codes,
                valid_queries,
                partial(_top_estimated_scores, n=n_probes),
                _RESULT_DDL,
            ),
            n_probes,
        )
        probe_scores = materialize(
            top_per_query(self._scored(top_estimates, valid_queries), k)
        )
        thresholds = probe_scores.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"), F.col("score").alias("bar")
        )
        filter_candidates = partial(_filter_by_upper_bound, deviations=deviations)
        candidates = apply_cogrouped(
            replicated_codes,
            valid_queries.join(thresholds, "vec_id", "left"),
            filter_candidates,
            _CANDIDATE_DDL,
        )
        reranked = apply_cogrouped(
            candidates.join(self.rows, "vec_id"),
            valid_queries,
            partial(_top_exact_scores, n=k),
            _RESULT_DDL,
        )
        neighbours = (
            top_per_query(reranked, k)
            .unionByName(probe_scores)
            .dropDuplicates(["query_id", "vec_id"])
        )
        return top_per_query(neighbours, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _scored(self, pairs: DataFrame, valid_queries: DataFrame) -> DataFrame:
        """Compute the exact ``score`` of (query_id, vec_id) pairs. Intended for a few pairs per query."""
        queries = valid_queries.select(
            F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")
        )
        pair_embeddings = (
            materialize(pairs.select("query_id", "vec_id"))
            .join(self.rows, "vec_id")
            .join(queries, "query_id")
        )
        products = F.zip_with(
            "query",
            "embedding",
            lambda a, b: F.coalesce(a.cast("double") * b, F.lit(0.0)),
        )
        return pair_embeddings.select(
            "query_id",
            "vec_id",
            F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("score"),
        )


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per id, dropping vectors that are null, empty, all zeros, or contain null or non-finite values.

    Null ids are dropped. Duplicate ids keep the lexicographically smallest vector. The search compares
    vectors of different lengths as if they were zero-padded.
    """

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_valid)
    return valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _assign_groups(
    df: DataFrame, group_column: str, rows_per_group: int
) -> tuple[DataFrame, Column]:
    """Add a hash-based ``group_column`` to materialized rows, and also return a column that explodes over all groups."""
    n_groups = df.count() // rows_per_group + 1
    assigned_rows = df.withColumn(
        group_column, F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).cast("int")
    )
    return assigned_rows, F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias(
        group_column
    )


def _estimate_inner_products(
    cell: pa.Table, queries: np.ndarray, rotation: Rotation
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and its estimated inner products with every vector in the cell."""
    code_bytes = rotation.bits // 8
    codes_by_position = (
        Ragged.of_bytes(cell["code"].combine_chunks())
        .values.reshape(-1, code_bytes)
        .T.astype(np.intp)
    )
    scale = cell["scale"].to_numpy()
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        query_slice = slice(start, start + _QUERIES_PER_BATCH)
        norms = np.maximum(
            np.linalg.norm(queries[query_slice], axis=1, keepdims=True),
            np.finfo(float).tiny,
        )
        rotated = ((queries[query_slice] / norms) @ rotation.matrix).astype(np.float32)
        sums = np.zeros((len(cell), len(rotated)), np.float32)
        for lookup_table, codes in zip(
            _SIGNS @ rotated.T.reshape(code_bytes, 8, -1),
            codes_by_position,
            strict=True,
        ):
            sums += lookup_table.take(codes, axis=0)
        yield query_slice, np.ascontiguousarray(sums.T) * scale * norms + queries[
            query_slice
        ] @ rotation.centre[:, None]


def _top_estimated_scores(
    cell: pa.Table, block: pa.Table, rotation: Rotation, n: int
) -> pa.Table:
    vec_ids = cell["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    result_batches = []
    # Take one extra candidate, because one of them may be the query itself.
    if n := min(n + 1, len(cell)):
        for query_slice, estimates in _estimate_inner_products(
            cell, rotation.dense(block["embedding"].combine_chunks()), rotation
        ):
            top_idx = np.argpartition(estimates, -n, axis=1)[:, -n:]
            columns = (
                np.repeat(query_ids[query_slice], n),
                vec_ids[top_idx].ravel(),
                np.take_along_axis(estimates, top_idx, 1).ravel(),
            )
            result_batches.append(
                pa.record_batch(list(columns), _RESULT_SCHEMA).filter(
                    columns[0] != columns[1]
                )
            )
    return pa.Table.from_batches(result_batches, _RESULT_SCHEMA)


def _filter_by_upper_bound(
    cell: pa.Table, block: pa.Table, rotation: Rotation, deviations: float
) -> pa.Table:
    """Return the vectors whose upper bound reaches any query's threshold (``bar``), with a bitmask of those queries."""
    embeddings = block["embedding"].combine_chunks()
    queries = rotation.dense(embeddings)
    tail_norms = rotation.tails(embeddings)
    thresholds = block["bar"].fill_null(-np.inf)
    error_weights = np.column_stack(
        [deviations * np.linalg.norm(queries, axis=1), tail_norms]
    )
    errors = np.stack([cell["error"].to_numpy(), cell["tail"].to_numpy()])
    bitmasks = [np.empty((0, len(cell)), np.uint8)]
    for query_slice, estimates in _estimate_inner_products(cell, queries, rotation):
        bitmasks.append(
            np.packbits(
                estimates + error_weights[query_slice] @ errors
                >= thresholds[query_slice].to_numpy()[:, None],
                axis=0,
            )
        )
    masks_by_vector = np.concatenate(bitmasks).T
    packed_masks = Ragged.of_lengths(
        masks_by_vector.ravel(), np.full(len(cell), masks_by_vector.shape[1])
    ).as_binary()
    return (
        cell.select(["cell", "block", "vec_id"])
        .append_column("marks", packed_masks)
        .filter(masks_by_vector.any(axis=1))
    )


def _top_exact_scores(
    marked: pa.Table, block: pa.Table, rotation: Rotation, n: int
) -> pa.Table:
    """Return each query's top ``n`` exact scores, summed in dimension order so that identical vectors tie."""
    if not len(marked):
        return _RESULT_SCHEMA.empty_table()
    vectors, queries = (
        table["embedding"].combine_chunks() for table in (marked, block)
    )
    vectors_by_dim, queries_by_dim = (
        np.ascontiguousarray(rotation.dense(embeddings).T)
        for embeddings in (vectors, queries)
    )
    vector_has_tail, query_has_tail = (
        rotation.tails(embeddings) > 0 for embeddings in (vectors, queries)
    )
    vec_ids = marked["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    result_batches = []
    bitmasks = (
        Ragged.of_bytes(marked["marks"].combine_chunks())
        .values.reshape(len(marked), -1)
        .T
    )
    for byte_idx, mask_bytes in enumerate(bitmasks):
        query_idx, vector_idx = np.nonzero(np.unpackbits(mask_bytes[None], axis=0))
        query_idx += 8 * byte_idx
        scores = np.zeros(len(query_idx))
        for query_values, vector_values in zip(
            queries_by_dim, vectors_by_dim, strict=True
        ):
            scores += query_values.take(query_idx) * vector_values.take(vector_idx)
        for pair_idx in np.flatnonzero(
            query_has_tail[query_idx] & vector_has_tail[vector_idx]
        ):
            query_values = np.array(queries[query_idx[pair_idx]].as_py())
            vector_values = np.array(vectors[vector_idx[pair_idx]].as_py())
            scores[pair_idx] = np.cumsum(
                query_values[: len(vector_values)] * vector_values[: len(query_values)]
            )[-1]
        is_self = query_ids[query_idx] == vec_ids[vector_idx]
        order = np.lexsort((vec_ids[vector_idx], -scores, is_self, query_idx))
        top_idx = order[
            (np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < n)
            & ~is_self[order]
        ]
        result_batches.append(
            pa.record_batch(
                [
                    query_ids[query_idx[top_idx]],
                    vec_ids[vector_idx[top_idx]],
                    scores[top_idx],
                ],
                _RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(result_batches, _RESULT_SCHEMA)
