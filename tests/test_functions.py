"""Tests that check column expressions against plain Python. The malformed strings and bytes are synthetic."""

import io
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.made_up import LINE_WORDS
from tests.support import evaluate
from tidetally.functions import messages, numbers, periods, text

# Each Hypothesis example is a list of values evaluated in a single Spark job.
large_list_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def large_lists(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=150, max_size=200)


def test_splits_lines_into_words(spark):
    actual = evaluate(spark, text.words, list(LINE_WORDS), "STRING")
    assert [words or [] for words in actual] == list(LINE_WORDS.values())


@large_list_settings
@given(large_lists(st.text(" a\t \n", max_size=6)))
def test_word_split_round_trips_except_for_trailing_spaces(spark, lines):
    actual = evaluate(spark, text.words, lines, "STRING")
    assert [" ".join(words or []) for words in actual] == [
        line.rstrip(" ") for line in lines
    ]


@large_list_settings
@given(large_lists(st.text("\r\na \f\u0085", max_size=6)))
def test_splits_lines_on_universal_newlines(spark, texts):
    expected = [
        [line.removesuffix("\n") for line in io.StringIO(t, newline=None)]
        for t in texts
    ]
    assert evaluate(spark, text.lines, texts, "STRING") == expected


@large_list_settings
@given(
    large_lists(
        st.lists(
            st.sampled_from(b"a\x80\x9f\xa0\xbd\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\xff"),
            max_size=5,
        ).map(bytes)
    )
)
def test_decode_replaces_invalid_utf8(spark, payloads):
    decoded = [raw.decode(errors="replace") for raw in payloads]
    assert evaluate(spark, text.decode, payloads, "BINARY") == decoded
    invalid_flags = [
        value.encode() != raw for value, raw in zip(decoded, payloads, strict=True)
    ]
    assert evaluate(spark, text.is_damaged, payloads, "BINARY") == invalid_flags


def test_readings_are_strict_32_bit_integers(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "007": 7,
        "-0": 0,
        "0" * 30 + "7": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = {
        None: "null_value",
        **dict.fromkeys(
            ["", " 7", "7 ", "7\n", "7.0", "+", "--7", "٧", "Message: 1"], "not_integer"
        ),
        **dict.fromkeys(["2147483648", "-2147483649", "9" * 40], "out_of_range"),
    }
    values = [*valid, *invalid]
    assert evaluate(spark, messages.reading, values, "STRING") == [
        valid.get(v) for v in values
    ]
    reasons = evaluate(
        spark,
        lambda value: messages.rejection_reason(F.lit("h1"), value),
        values,
        "STRING",
    )
    assert reasons == [invalid.get(v) for v in values]


def test_parses_and_validates_message_keys(spark):
    expected = {
        "h1 cpu": ("h1", "cpu", None),
        "h1": ("h1", "", None),
        "h1  cpu": ("h1", "", None),
        " h1": ("", "h1", None),
        "": ("", "", None),
        "h1\tcpu x y": ("h1\tcpu", "x", None),
        "  ": ("", "", "blank_key"),
        None: (None, None, "null_key"),
    }

    def parse_key(key):
        return F.array(
            messages.host(key),
            messages.extract_metric(key),
            messages.rejection_reason(key, F.lit("1")),
        )

    assert list(
        map(tuple, evaluate(spark, parse_key, list(expected), "STRING"))
    ) == list(expected.values())


def test_parses_feed_sequence_numbers(spark):
    expected = {
        "Message: 1": 1,
        "Message: " + "9" * 18: 10**18 - 1,
        "Message: " + "9" * 19: None,
    }
    expected |= dict.fromkeys(
        ["Message: 01", "Message: 1\n", " Message: 1", "Message: ", None]
    )
    assert evaluate(spark, messages.feed_number, list(expected), "STRING") == list(
        expected.values()
    )


@pytest.mark.parametrize("n", [1, 2, 7])
def test_mean_rounds_half_up_without_precision_loss(spark, n):
    totals = [*range(-8, 9), 2**63 - 1, 2**53 + 1, -(2**62) - 1]
    means = evaluate(
        spark, lambda total: numbers.rounded_mean(total, F.lit(n)), totals, "BIGINT"
    )
    assert means == [floor(Fraction(total, n) + Fraction(1, 2)) for total in totals]


def test_periods_are_half_open_before_and_after_epoch(spark):
    timestamps = [-10_000_001, -10_000_000, -1, 0, 9_999_999, 10_000_000]
    period_ends = evaluate(
        spark, lambda ts: periods.period_end(ts, 10), timestamps, "TIMESTAMP"
    )
    assert period_ends == [-10, 0, 0, 10, 10, 20]
    days = evaluate(spark, periods.utc_day, [-1, 0, 86_399_999_999], "TIMESTAMP")
    assert list(map(str, days)) == ["1969-12-31", "1970-01-01", "1970-01-01"]


@pytest.mark.parametrize("lengths", [(0, 30, 10), (3, 30, 10), (2, 25, 10)])
def test_timing_rejects_zero_or_misaligned_durations(lengths):
    with pytest.raises(ValueError):
        periods.Timing(*lengths)
