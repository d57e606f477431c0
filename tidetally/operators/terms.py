"""Single-pass search for multiple literal terms using Aho-Corasick automata."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.storage import get_shuffle_partitions

# Approximate limit on total term characters per automaton. Each character uses about 60 bytes.
AUTOMATON_CHARS = 2_000_000


class TermMatcher:
    """Match lines against (term_id, term) rows using case-sensitive literal substring search.

    Null terms and null lines never match, and an empty term matches every non-null line. The cost per
    line is linear in its length plus its matches, regardless of the number of terms. Terms totaling up
    to ``automaton_chars`` characters are broadcast, which avoids shuffling the lines. Larger term sets
    are hash-partitioned into shards of about that size, and each line is sent to one task per shard.
    """

    def __init__(self, terms: DataFrame, automaton_chars: int = AUTOMATON_CHARS):
        self.terms = terms.filter(F.col("term").isNotNull()).select(
            "term_id", F.make_valid_utf8("term").alias("term")
        )
        total_chars = self.terms.agg(F.sum(F.length("term") + 1)).first()[0] or 1
        self.shards = -(-total_chars // automaton_chars)
        if self.shards == 1:
            self._shared = terms.sparkSession.sparkContext.broadcast(
                _compile_automaton(self.terms.toArrow())
            )

    def matches(self, lines: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``term_id`` once for each matching (line, term) pair."""
        search_input = lines.filter(F.col("line").isNotNull()).select(
            *keep_cols, F.make_valid_utf8("line").alias("searched")
        )
        schema = search_input.select(
            *keep_cols, F.lit(None).cast("bigint").alias("term_id")
        ).schema
        if self.shards == 1:
            return search_input.mapInArrow(
                partial(_search_with_broadcast, self._shared), schema
            )

        tasks_per_shard = max(
            get_shuffle_partitions(lines.sparkSession) // self.shards, 1
        )

        def hash_and_replicate(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            bucketed = df.withColumn(
                bucket_col,
                F.pmod(F.xxhash64(*df.columns), F.lit(n_buckets)).cast("int"),
            )
            return bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )

        combined = hash_and_replicate(
            search_input, "lane", tasks_per_shard, "shard", self.shards
        ).unionByName(
            hash_and_replicate(
                self.terms, "shard", self.shards, "lane", tasks_per_shard
            ),
            allowMissingColumns=True,
        )
        partitioned = combined.repartitionById(
            self.shards * tasks_per_shard,
            F.col("shard") * tasks_per_shard + F.col("lane"),
        ).drop("shard", "lane")
        return partitioned.sortWithinPartitions(F.col("term").isNull()).mapInArrow(
            _search_with_leading_terms, schema
        )


def count_term_lines(
    lines: DataFrame, terms: DataFrame, automaton_chars: int = AUTOMATON_CHARS
) -> DataFrame:
    """Count the matching lines and distinct files for every term."""
    return count_matches(
        TermMatcher(terms, automaton_chars).matches(lines, "file_id"), terms, "file_id"
    )


def count_matches(matches: DataFrame, terms: DataFrame, file_key: str) -> DataFrame:
    """Add ``n_lines`` and ``n_files`` from ``matches`` to every term, using zero for unmatched terms."""
    counts = matches.groupBy("term_id").agg(
        F.count("*").alias("n_lines"), F.count_distinct(file_key).alias("n_files")
    )
    return terms.join(counts, "term_id", "left").fillna(0, ["n_lines", "n_files"])


def _compile_automaton(terms: pa.Table) -> tuple[ahocorasick.Automaton, pa.Array]:
    """Return an automaton mapping each distinct term to an index, and the term IDs for each index.

    Index 0 is reserved for the empty term.
    """
    ids_by_term = defaultdict(list, {"": []})
    for term_id, term in zip(
        terms["term_id"].to_pylist(), terms["term"].to_pylist(), strict=True
    ):
        ids_by_term[term].append(term_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, term in enumerate(ids_by_term):
        automaton.add_word(term, index)
    automaton.make_automaton()
    return automaton, pa.array(ids_by_term.values(), pa.list_(pa.int64()))


def _search(
    automaton: ahocorasick.Automaton, term_ids: pa.Array, lines: pa.RecordBatch
) -> pa.RecordBatch:
    iter_matches = automaton.iter if len(automaton) else lambda _: ()
    matches_per_line = [
        {0, *map(itemgetter(1), iter_matches(line))}
        for line in lines["searched"].to_pylist()
    ]
    matched_ids = term_ids.take(
        np.fromiter(chain.from_iterable(matches_per_line), np.int64)
    )
    line_indices = np.repeat(
        np.arange(len(matches_per_line)), list(map(len, matches_per_line))
    )
    matched_rows = lines.drop_columns("searched").take(
        line_indices[matched_ids.value_parent_indices().to_numpy()]
    )
    return pa.record_batch(
        [*matched_rows.columns, matched_ids.flatten()],
        [*matched_rows.column_names, "term_id"],
    )


def _search_with_broadcast(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (_search(*shared.value, batch) for batch in batches)


def _search_with_leading_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    terms, compiled = [], None
    for batch in batches:
        n_terms = len(batch) - batch["term"].null_count
        if compiled is None:
            terms.append(batch.select(["term_id", "term"])[:n_terms])
        if n_terms < len(batch):
            compiled = compiled or _compile_automaton(pa.Table.from_batches(terms))
            yield _search(*compiled, batch.drop_columns(["term_id", "term"])[n_terms:])
