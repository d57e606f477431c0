"""Tests for parsing the text of enriched messages."""

import pyarrow as pa

from tests.support import create_df, collect_sorted
from tidetally.operators import enriched_text
from tidetally.operators.enriched_text import FIELDS, parse_enriched

ENRICHMENT_SUFFIX = "-3, Host Counts: (, Counts: 1) (h1, Counts: 2) ((é,, Counts: 4) "


def test_batch_aggregates_are_parsed_once_per_batch(monkeypatch):
    calls, original = [], enriched_text._read_facts
    monkeypatch.setattr(
        enriched_text,
        "_read_facts",
        lambda suffix: calls.append(suffix) or original(suffix),
    )
    parsed = enriched_text._parse_numeric_fields(
        pa.array([ENRICHMENT_SUFFIX] * 300), pa.array(["h1", "", "h2"] * 100)
    )
    assert parsed.field("host_rows").to_pylist() == [2, 1, None] * 100 and calls == [
        ENRICHMENT_SUFFIX
    ]


def test_only_complete_messages_listing_their_own_host_are_well_formed(spark):
    # Synthetic input: two valid messages, followed by malformed ones.
    valid = [
        f"Message: ({key},+7), Average Value: {ENRICHMENT_SUFFIX}"
        for key in ("(é, 😀), Average Value: 1", " cpu")
    ]
    count_overflow = valid[1] + f"(h, Counts: {'9' * 15}) " * 10_000
    malformed = [
        None,
        "",
        ENRICHMENT_SUFFIX,
        valid[0][:-1],
        valid[0] + "\n",
        valid[1].replace(" cpu", "h2"),
        valid[1][1:],
        count_overflow,
    ]
    parsed_df = parse_enriched(
        create_df(spark, [(text,) for text in valid + malformed], "text STRING")
    )
    expected = [(" cpu", 7, -3, 3, 7, 1), ("(é, 😀), Average Value: 1", 7, -3, 3, 7, 4)]
    assert collect_sorted(parsed_df.filter("well_formed").select(*FIELDS)) == expected
    assert parsed_df.filter("NOT well_formed").count() == len(malformed)
