"""Parsing of enriched message text.

A key may contain anything, including the format's own delimiters. Hosts contain no spaces and values no
commas, so the text is parsed from the right, where delimiters are unambiguous. The suffix holds the batch
metrics (``facts``). It grows with the number of hosts and is identical for all messages in a batch, so each
distinct suffix is parsed only once per Arrow batch.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.functions import messages as parts

_OPENING, _, _BEFORE_AVERAGE, _BEFORE_HOSTS, _ = parts.ENRICHED_FORMAT.split("%s")
_ENTRY = re.compile(re.escape(parts.HOST_COUNT_FORMAT) % ("([^ ]*)", "([0-9]{1,15})"))
_FACTS = re.compile(
    f"(-?[0-9]{{1,18}}){re.escape(_BEFORE_HOSTS)}((?:{_ENTRY.pattern})++)"
)
_NUMERIC_FIELDS = ("avg_value", "n_hosts", "batch_rows", "host_rows")

FIELDS = ("msg_key", "reading", *_NUMERIC_FIELDS)


def parse_enriched(messages: DataFrame) -> DataFrame:
    """Parse ``text`` and add ``FIELDS`` and a ``well_formed`` flag. The fields are valid only if it is true."""
    text = F.col("text")
    record = F.col("record")
    facts = F.col("facts")
    split_messages = messages.withColumn(
        "facts", F.substring_index(text, _BEFORE_AVERAGE, -1)
    ).withColumn("record", _before(text, facts, _BEFORE_AVERAGE))
    value = F.substring_index(record, ",", -1)
    key = F.substr(_before(record, value, ","), F.lit(len(_OPENING) + 1))
    with_record_fields = split_messages.withColumns(
        {"msg_key": key, "reading": parts.reading(value)}
    )

    parse_numeric_udf = F.arrow_udf(
        _parse_numeric_fields, ", ".join(f"{name} BIGINT" for name in _NUMERIC_FIELDS)
    )
    parsed = with_record_fields.withColumn(
        "numbers", parse_numeric_udf(facts, parts.host(F.col("msg_key")))
    )
    has_numeric_fields = (
        F.col("reading").isNotNull() & F.col("numbers.host_rows").isNotNull()
    )
    well_formed = F.coalesce(
        record.startswith(_OPENING) & has_numeric_fields, F.lit(False)
    ).alias("well_formed")
    return parsed.select(
        *messages.columns, "msg_key", "reading", "numbers.*", well_formed
    )


def _parse_numeric_fields(facts: pa.Array, hosts: pa.Array) -> pa.Array:
    """Parse each message's ``_NUMERIC_FIELDS``. ``host_rows`` is null if ``facts`` is malformed or lacks its host."""
    encoded = facts.fill_null("").dictionary_encode()
    *batch_metrics, host_counts = zip(
        *map(_read_facts, encoded.dictionary.to_pylist()), strict=True
    )
    host_rows = [
        host_counts[index].get(host)
        for index, host in zip(
            encoded.indices.to_pylist(), hosts.to_pylist(), strict=True
        )
    ]
    columns = [
        pa.array(values, pa.int64()).take(encoded.indices) for values in batch_metrics
    ]
    return pa.StructArray.from_arrays(
        [*columns, pa.array(host_rows, pa.int64())], _NUMERIC_FIELDS
    )


def _read_facts(
    facts: str,
) -> tuple[int | None, int | None, int | None, dict[str, int]]:
    """Parse ``facts`` into the average, number of host entries, total row count and per-host counts."""
    if match := _FACTS.fullmatch(facts):
        entries = [(host, int(n)) for host, n in _ENTRY.findall(match[2])]
        if (total := sum(n for _, n in entries)) < 2**63:
            return int(match[1]), len(entries), total, dict(entries)
    return None, None, None, {}


def _before(text: Column, tail: Column, separator: str) -> Column:
    """Strip the trailing ``separator`` and ``tail`` by byte length, since counting characters scans the whole text."""
    prefix_length = F.octet_length(text) - F.octet_length(tail) - len(separator)
    return F.substring(text.cast("binary"), 1, prefix_length).cast("string")
