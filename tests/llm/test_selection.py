"""Test quality filtering and source mixing against reference implementations and labeled data."""

import math
import random
import re
import statistics
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    edge_case_rows,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import data_dir, create_df
from tidetally.llm import balancing, mixing, quality, queries

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_metrics_handle_edge_cases(as_if_large):
    phrase = "a b c d e"
    texts = [
        "x " * 6,
        f"{phrase} {generate_text(1, 40)} {phrase}",
        f"{phrase} {generate_text(1, 39)} {phrase}",
        phrase,
        "#<a>\n \n#<a>\n \n#<a> ",
    ]
    rows = [
        *(
            (*row, lang)
            for row, lang in zip(
                edge_case_rows(), cycle(["en", None, "xx"]), strict=False
            )
        ),
        *assign_doc_ids(texts, 100),
    ]
    assessed_df = quality.assess_quality(create_documents_df(as_if_large, rows)).select(
        "doc.doc_id", "quality.*"
    )
    assert_same_rows(
        assessed_df.select("doc_id", *BASE_COLUMNS),
        [(row[0], *expected_base_metrics(row[1])) for row in rows],
    )
    assert assessed_df.filter("base_failed AND kept").isEmpty()


def test_base_metrics_on_sample_data(spark):
    result_df = queries.quality_verdicts(spark, data_dir("sf0.001")).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_same_rows(
        result_df,
        [(doc_id, *expected_base_metrics(text)) for doc_id, text in sample_rows()],
    )


def test_jensen_shannon_distance():
    distances = quality.jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0]]), np.array([1, 1, 0])
    )
    expected_distance = math.sqrt(
        0.5 * math.log2(4 / 3) + 0.25 * math.log2(2 / 3) + 0.25
    )
    assert distances.tolist() == pytest.approx([0, 1, expected_distance])


def test_quality_filter_drops_per_language_outliers(spark):
    # Synthetic texts, deliberately corrupted for this test.
    clean_text = generate_text(99, 400)
    corrupted_texts = {
        100: clean_text.upper(),
        101: clean_text.replace(" ", " | "),
        102: " ".join(word for word in clean_text.split() if len(word) > 4),
        103: " ".join(str(n**3) for n in range(400)),
    }
    exempt_rows = [
        (104, " ".join(clean_text.upper().split()[:15])),
        (105, corrupted_texts[102], None),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *assign_doc_ids([generate_text(seed, 60 + 9 * seed) for seed in range(40)]),
            *corrupted_texts.items(),
            *exempt_rows,
        ],
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id in (*range(40), 104, 105)]
    )

    references = quality.build_language_references(docs_df)
    new_docs_df = create_documents_df(
        spark,
        [
            (1, clean_text),
            (2, corrupted_texts[100]),
            (3, corrupted_texts[100], "unheard of"),
        ],
    )
    assert_same_rows(
        quality.filter_by_quality(new_docs_df, references).select("doc_id"),
        [(1,), (3,)],
    )


def test_distances_and_verdicts_match_reference(spark):
    def generate_corrupted_text(seed: int) -> str:
        """Generate text with words uppercased, replaced by numbers or prefixed, at a rate that grows with the seed."""
        rng = random.Random(seed)
        corrupt = [
            str.upper,
            lambda word: f"{len(word) * seed}!",
            lambda word: f"x{word}",
        ]
        words = generate_text(seed, 15 + 4 * seed).split()
        return " ".join(
            corrupt[seed % 3](word) if rng.random() < (seed - 45) / 30 else word
            for word in words
        )

    def count_char_classes(text: str) -> list[int]:
        return [
            len(re.findall(pattern, text))
            for pattern in ("[a-z]", "[A-Z]", "[0-9]", " ", r"\.", "!")
        ]

    def count_normalized_words(text: str) -> Counter:
        return Counter(word.lower().strip(string.punctuation) for word in text.split())

    def bin_word_counts(counts: Counter) -> list[int]:
        return [
            *(counts[word] for word in top_words),
            counts.total() - sum(counts[word] for word in top_words),
        ]

    def compute_js_distance(observed: list[int], reference: list[int]) -> float:
        probabilities = [
            (a / sum(observed), b / sum(reference))
            for a, b in zip(observed, reference, strict=True)
        ]
        return math.sqrt(
            sum(
                p * math.log2(2 * p / sum(pair)) / 2
                for pair in probabilities
                for p in pair
                if p
            )
        )

    texts = list(map(generate_corrupted_text, range(75)))
    class_frequencies = [
        [800 * n // len(text) for n in count_char_classes(text)] for text in texts
    ]
    median_frequencies = list(
        map(statistics.median_low, zip(*class_frequencies, strict=True))
    )
    corpus_counts = count_normalized_words(" ".join(texts))
    top_words = sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[
        :24
    ]
    outcomes = set()
    for text, metrics in (
        quality.assess_quality(create_documents_df(spark, assign_doc_ids(texts)))
        .select("doc.text", "quality")
        .collect()
    ):
        n_words = len(text.split())
        noise = 1 / (8 * math.log(2) * len(text.split()))
        class_distance = (
            compute_js_distance(count_char_classes(text), median_frequencies)
            if n_words >= 20
            else None
        )
        word_distance = (
            compute_js_distance(
                bin_word_counts(count_normalized_words(text)),
                bin_word_counts(corpus_counts),
            )
            if n_words >= 50
            else None
        )
        exceeds_threshold = (class_distance or 0) ** 2 > 0.18**2 + 9 * noise, (
            word_distance or 0
        ) ** 2 > 0.3**2 + 24 * noise
        assert (metrics.class_distance, metrics.word_distance) == pytest.approx(
            (class_distance, word_distance)
        )
        assert metrics.kept == (not any(exceeds_threshold))
        outcomes.add(exceeds_threshold)
    assert len(outcomes) >= 3


def test_verdicts_agree_with_held_out_labels(spark):
    labels_df = queries.read_corpus_table(spark, data_dir("sf0.01"), "labels")
    verdicts_df = queries.quality_verdicts(spark, data_dir("sf0.01")).join(
        labels_df, "doc_id"
    )
    pass_rate = F.avg(F.col("kept").cast("int"))
    assert (
        verdicts_df.filter("quality = 1 AND NOT base_failed").agg(pass_rate).first()[0]
        >= 0.99
    )
    assert verdicts_df.filter("quality = 0").agg(pass_rate).first()[0] <= 0.15


def expected_source_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1]), strict=False))
    targets = {}
    while weights:
        budget_per_weight = (
            Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 2 * sizes[source]
            )
    return targets


def mixed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["B", "a", "é", "😀", "\uffff", "", None]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), rng.choice("xy"), rng.choice(sources))
        for n in range(100, 1600)
    ]
    return [
        *rows,
        *((*row, "x", "odd") for row in edge_case_rows()),
        (99, None, None, "wordless"),
    ]


def test_sampled_source_sizes_approximate_targets(as_if_large):
    rows = mixed_rows()
    docs_df = create_documents_df(as_if_large, rows)
    sizes_df = mixing.document_sizes(docs_df, "source")
    targets_df = mixing.source_targets(sizes_df)
    source_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    expected = expected_source_targets(source_sizes)
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )

    mix = mixing.balance(sizes_df, {"source": targets_df})
    rows_with_copies = mix.with_copies(sizes_df).collect()
    sampled_sizes = Counter()
    for row in rows_with_copies:
        assert (
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            or row.size == row.copies == 0
        )
        sampled_sizes[row.source] += row.copies * row.size
    assert len(rows_with_copies) == len(rows)
    assert all(
        abs(sampled_sizes[source] - target) <= 0.01 * target
        for source, target in expected.items()
        if source != "odd"
    )

    resampled_df = mixing.balance(
        mixing.document_sizes(docs_df.repartition(7), "source"), {"source": targets_df}
    ).apply(docs_df)
    assert resampled_df.dtypes == docs_df.dtypes
    assert_same_rows(
        resampled_df.select("doc_id"),
        [(row.doc_id,) for row in rows_with_copies for _ in range(row.copies)],
    )


def test_multi_column_targets_scale_base_rates(spark):
    rows = [
        (n, 10, "ab"[n % 2], "xy"[n % 3 == 0], [0.5, None][n % 5 > 0])
        for n in range(300)
    ]
    sizes_df = create_df(
        spark,
        rows,
        "doc_id BIGINT, size BIGINT, source STRING, lang STRING, prior DOUBLE",
    )
    targets = {
        "source": create_df(
            spark, [("a", 1800.0), ("b", 900.0)], "source STRING, target DOUBLE"
        ),
        "lang": create_df(
            spark, [("x", 1500.0), ("y", 1200.0)], "lang STRING, target DOUBLE"
        ),
    }
    mix = mixing.balance(sizes_df, targets, base_rate="prior", most=3)
    marginal_totals = defaultdict(float)
    scale_factors = {}
    for row in mix.with_copies(sizes_df).collect():
        marginal_totals[row.source] += row.size * row.rate
        marginal_totals[row.lang] += row.size * row.rate
        assert scale_factors.setdefault(
            row.source + row.lang, row.rate / (row.prior or 1)
        ) == pytest.approx(row.rate / (row.prior or 1))
    assert marginal_totals == pytest.approx(
        {"a": 1800, "b": 900, "x": 1500, "y": 1200}, rel=1e-5
    )
    assert scale_factors["ax"] * scale_factors["by"] == pytest.approx(
        scale_factors["ay"] * scale_factors["bx"]
    )


def test_newton_solver_matches_dense_solver_on_correlated_columns(spark):
    # Source almost determines language, so rescaling one column at a time takes hundreds of iterations.
    cells = [
        (f"s{n % 5}", f"l{n % 3}", f"k{n % 2}", 5_000 if n % 5 % 3 == n % 3 else 20 + n)
        for n in range(30)
    ]
    groups = sorted({name for cell in cells for name in cell[:3]})
    membership = np.array([[name in cell for cell in cells] for name in groups])
    word_counts = np.array([c[3] for c in cells])
    target_totals = membership @ (
        word_counts
        * np.minimum(
            np.exp(np.random.default_rng(0).normal(0, 0.5, len(groups)) @ membership), 2
        )
    )
    multipliers = np.zeros(len(groups))
    for _ in range(100_000):
        multipliers += (
            np.log(
                target_totals
                / (
                    membership
                    @ (word_counts * np.minimum(np.exp(multipliers @ membership), 2))
                )
            )
            / 3
        )
    expected = np.minimum(np.exp(multipliers @ membership), 2)
    assert 0 < (expected == 2).sum() < 30

    target_rows = list(zip(groups, target_totals.tolist(), strict=True))
    targets = {
        c: create_df(
            spark,
            [row for row in target_rows if row[0][0] == c],
            f"{c} STRING, target DOUBLE",
        )
        for c in "lsk"
    }
    cells_df = create_df(spark, cells, "s STRING, l STRING, k STRING, words BIGINT")
    initial_df = cells_df.selectExpr("(s, l, k) AS cell", "words", "1D AS tilted")
    calibrated_df = balancing.calibrate_rates(
        initial_df, targets, most=2, tolerance=1e-8, iterations=12
    )
    rates = {tuple(row.cell): min(row.tilted, 2) for row in calibrated_df.collect()}
    assert [rates[cell[:3]] for cell in cells] == pytest.approx(expected, rel=1e-4)


def test_infeasible_target_raises_and_zero_target_excludes_source(spark):
    sizes_df = create_df(
        spark,
        [(1, 10, "a"), (2, 10, "free")],
        "doc_id BIGINT, size BIGINT, source STRING",
    )

    def balance_to_target(target):
        return mixing.balance(
            sizes_df,
            {
                "source": create_df(
                    spark, [("a", target)], "source STRING, target DOUBLE"
                )
            },
            iterations=3,
        )

    assert_same_rows(
        balance_to_target(0.0).with_copies(sizes_df).select("doc_id", "copies"),
        [(1, 0), (2, 1)],
    )
    with pytest.raises(balancing.InfeasibleTargetsError):
        balance_to_target(21.0)


def test_source_mix_on_sample_data(spark):
    docs_df = queries.read_corpus_table(spark, data_dir("sf0.01"))
    rows = (
        queries.source_mix(spark, data_dir("sf0.01")).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.size == len(split_words(row.text)) and row.taken <= 2 * row.size
        for row in rows
    )
    expected = expected_source_targets({row.source: row.source_size for row in rows})
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    for source, target in expected.items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.05
        )
