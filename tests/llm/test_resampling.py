"""Test importance resampling and k-th smallest selection against pure-Python reference implementations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.llm.test_duplicates import ASCII_LOWER
from tests.support import data_dir, create_df
from tidetally.llm import queries, selection
from tidetally.llm.resampling import (
    ResamplingConfig,
    feature_buckets,
    filter_sampled,
    resample,
)
from tidetally.storage import materialize


def hash_features(text: str | None, n_buckets: int = 10_000) -> list[int]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    return [
        zlib.crc32(feature.encode()) % n_buckets
        for feature in (*words, *map(" ".join, pairwise(words)))
    ]


def expected_resampled_rows(
    rows: list[tuple], target_texts: list[str | None], sample_pct: int = 25
) -> list[tuple]:
    corpus_counts = Counter(
        bucket for _, text in rows for bucket in hash_features(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_features(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    scored_rows = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[bucket] + 1)
            * corpus_total
            / ((corpus_counts[bucket] + 1) * target_total)
            for bucket in hash_features(text)
        ]
        log_weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = log_weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored_rows.append([doc_id, len(ratios), log_weight, score, None])
    eligible_rows = sorted(
        (row for row in scored_rows if row[1] >= 39),
        key=lambda row: (-row[3], row[0] is None, row[0]),
    )
    for rank, row in enumerate(
        eligible_rows[: sample_pct * len(eligible_rows) // 100], 1
    ):
        row[4] = rank
    return list(map(tuple, scored_rows))


@settings(deadline=None)
@given(st.lists(st.text("aZ09 _@[`{\x7f\né😀", max_size=30), max_size=8))
def test_feature_buckets_match_crc32_of_unigrams_and_bigrams(texts):
    unigrams, bigrams = feature_buckets(pa.array(texts, pa.string()), 997)
    actual = [
        [*unigram_row.tolist(), *bigram_row.tolist()]
        for unigram_row, bigram_row in zip(unigrams.rows(), bigrams.rows(), strict=True)
    ]
    assert actual == [hash_features(text, 997) for text in texts]


CASES = {
    "a quarter": (25, [generate_text(3, 200), None, ""]),
    "all, with an empty target": (100, []),
    "none": (0, ["one"]),
}


@pytest.mark.parametrize("name", CASES)
def test_resample_handles_edge_case_rows_and_tied_scores(
    as_if_large, side_by_side, request, name
):
    def check(name):
        sample_pct, target_texts = CASES[name]
        # Use enough identical texts to produce tied scores.
        rows = [
            *edge_case_rows(),
            (60, generate_text(6, 19)),
            *assign_doc_ids([generate_text(7, 20)] * 400, 100),
        ]
        target_df = create_df(
            as_if_large, [(text,) for text in target_texts], "text STRING"
        )
        result_df = resample(
            create_documents_df(as_if_large, rows),
            target_df,
            ResamplingConfig(sample_pct),
        )
        expected = expected_resampled_rows(rows, target_texts, sample_pct)
        assert len({row[3] for row in expected[-400:]}) < 400
        assert_same_rows(result_df.withColumn("key", result_df.key.doc_id), expected)

    side_by_side(request, check)


def test_resample_on_sample_data(spark):
    target_texts = pq.read_table(f"{data_dir('sf0.001')}/benchmark.parquet")[
        "text"
    ].to_pylist()
    assert_same_rows(
        queries.resampled_documents(spark, data_dir("sf0.001")),
        expected_resampled_rows(sample_rows(), target_texts),
    )


def test_keeps_documents_similar_to_target_and_preserves_schema(spark):
    similar_texts = [
        " ".join(random.Random(seed).choices("123", k=30)) for seed in range(10)
    ]
    docs = create_documents_df(
        spark,
        assign_doc_ids(
            [*similar_texts, *(generate_text(seed, 3_000) for seed in range(30))]
        ),
    )
    sampled_df = filter_sampled(
        docs, create_df(spark, [(text * 300,) for text in similar_texts], "text STRING")
    )
    assert sampled_df.dtypes == docs.dtypes
    assert_same_rows(sampled_df.select("doc_id"), [(doc_id,) for doc_id in range(10)])


@pytest.mark.parametrize("k", [1, 334, 1000])
def test_kth_smallest_prunes_a_quarter_per_pass_with_skewed_partitions(
    spark, monkeypatch, k
):
    # One partition holds the smallest third of the rows, and many keys are duplicated.
    keys_df = spark.range(333, numPartitions=1).union(
        spark.range(333, 1000, numPartitions=6)
    )
    remaining_counts = []
    original_weighted_median = selection.weighted_median

    def record_remaining_count(weighted_values):
        remaining_counts.append(sum(count for _, count in weighted_values))
        return original_weighted_median(weighted_values)

    monkeypatch.setattr(selection, "weighted_median", record_remaining_count)
    actual = selection.kth_smallest(
        materialize(keys_df.selectExpr("id div 10 AS a", "-(id % 3) AS b")), k
    )
    assert actual == sorted((n // 10, -(n % 3)) for n in range(1000))[k - 1]
    assert all(4 * after <= 3 * before for before, after in pairwise(remaining_counts))


def test_kth_smallest_rejects_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="no row number 4 among 3"):
        selection.kth_smallest(spark.range(3), 4)
