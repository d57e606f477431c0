"""Small synthetic test tables with deliberately corrupted keys, values and bytes."""

from __future__ import annotations

import random
import uuid
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BASE_EPOCH_SECONDS = 1_704_067_200  # 2024-01-01 00:00:00 UTC
MICROS_PER_SECOND = 1_000_000

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT, _LONG = pa.string(), pa.int64()
_ENVELOPE = {
    "topic": _TEXT,
    "partition_no": _LONG,
    "msg_offset": _LONG,
    "ts": _TIMESTAMP,
    "sent_at": _TIMESTAMP,
}
COLUMNS = {
    "host_messages": {**_ENVELOPE, "msg_key": _TEXT, "msg_value": _TEXT},
    "feed_messages": {**_ENVELOPE, "msg_key": _TEXT, "msg_value": _TEXT},
    "text_messages": {**_ENVELOPE, "msg_key": pa.binary(), "msg_value": pa.binary()},
    "socket_lines": {"line_id": _LONG, "ts": _TIMESTAMP, "line": _TEXT},
    "log_files": {"file_id": _LONG, "file_path": _TEXT, "file_text": _TEXT},
    "consumer_commits": {
        "job_name": _TEXT,
        "topic": _TEXT,
        "partition_no": _LONG,
        "next_offset": _LONG,
        "committed_at": _TIMESTAMP,
    },
    "host_faults": {
        "fault_id": _LONG,
        "host": _TEXT,
        "started_at": _TIMESTAMP,
        "ended_at": _TIMESTAMP,
    },
    "watch_terms": {"term_id": _LONG, "term": _TEXT},
}

# Input lines mapped to the words expected after splitting.
LINE_WORDS = {
    "a b a": ["a", "b", "a"],
    "a  b": ["a", "", "b"],
    " a": ["", "a"],
    "a  ": ["a"],
    "": [""],
    "   ": [],
    "A a, a": ["A", "a,", "a"],
    "a\tb": ["a\tb"],
    "b\t": ["b\t"],
    "é b": ["é b"],
    "Message: 1": ["Message:", "1"],
}

_HOSTS = ["h1", "h2", "H1", "h1,", "h1\t", "é", "ｚ", "\U0001d4cf", "lone"]
_EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "   ",
    " h1",
    "h1",
    "h1 ",
    "h1  cpu",
    "h1 x cpu",
    " cpu",
    "h1 cpu",
]
_EDGE_CASE_VALUES = [
    None,
    None,
    "",
    " 7",
    "7 ",
    "7\n",
    "+7",
    "007",
    "-0",
    "7.0",
    "NaN",
    "٧",
    "-",
    "1e3",
]
_BOUNDARY_VALUES = [
    "2147483647",
    "2147483647",
    "-2147483648",
    "2147483648",
    "9" * 25,
    "0" * 25 + "1",
]
_MALFORMED_UTF8 = [
    b"a\xffb",
    b"\xe2\x82 b",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98",
    b"\xc0\x80",
    "�".encode(),
]


def epoch_micros(seconds: float) -> int:
    """Convert an offset in seconds from ``BASE_EPOCH_SECONDS`` to epoch microseconds."""
    return BASE_EPOCH_SECONDS * MICROS_PER_SECOND + round(seconds * MICROS_PER_SECOND)


def make_message(
    offset: int, seconds: float, key, value, sent: float | None = None, topic="metrics"
) -> tuple:
    return (
        topic,
        0,
        offset,
        epoch_micros(seconds),
        None if sent is None else epoch_micros(sent),
        key,
        value,
    )


def write_file(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(COLUMNS[table].items())
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def add_stream_file(directory: Path, table: str, rows: Sequence[tuple]) -> None:
    """Atomically add a Parquet file to a directory that a streaming query may be reading."""
    directory.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    write_file(directory / f"_{name}", table, rows)
    (directory / f"_{name}").rename(directory / name)


def write_tables(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables to ``directory`` and return its path. Tables not provided are written empty."""
    for name in COLUMNS:
        write_file(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate tables with ties, boundary values, duplicates, multi-day gaps and a hot key in a third of the rows."""
    rng = random.Random(seed)
    host_messages = _generate_topic_rows(
        rng, ["metrics", "007", "a/b=c", "é"], _generate_host_payloads(rng)
    )
    clean_messages = [
        make_message(n, 3 * n - 40, f"h{n % 3} cpu", str(n), topic="clean")
        for n in range(30)
    ]
    text_payloads = [
        (
            ts,
            _generate_raw_bytes(rng, "sender"),
            _generate_raw_bytes(rng, _generate_line(rng)),
        )
        for ts in _generate_timestamps(rng, 250)
    ]
    terms = [
        "a",
        "b",
        "a",
        "",
        None,
        " ",
        "  ",
        "\t",
        ".*",
        "%",
        "\\",
        "é",
        "ERROR h1",
        "no such line",
    ]
    return {
        "host_messages": host_messages + clean_messages,
        "text_messages": _generate_topic_rows(
            rng, ["app_log", "audit_log", "support_chat", ""], text_payloads
        ),
        "feed_messages": _generate_topic_rows(
            rng, ["feed_1", "feed_2"], _generate_feed_payloads(rng)
        ),
        "socket_lines": [
            (999 - n, ts, _generate_line(rng))
            for n, ts in enumerate(_generate_timestamps(rng, 500))
        ],
        "log_files": _files(rng),
        "consumer_commits": _generate_commits(rng, host_messages),
        "host_faults": _generate_faults(rng),
        "watch_terms": list(enumerate(terms)),
    }


def _generate_timestamps(rng: random.Random, n: int) -> list[int]:
    """Generate sorted timestamps around midnight and about an hour and three days later, many on or near a boundary."""
    burst_starts = [-150, -150, -150, 3_540, 3_900, 3 * 86_400 - 30]
    return sorted(
        epoch_micros(
            rng.choice(burst_starts) + rng.randrange(0, 200, rng.choice([1, 2, 10, 30]))
        )
        + rng.choice([0, 0, -1, 1, 500_000])
        for _ in range(n)
    )


def _generate_host_payloads(rng: random.Random) -> list[tuple]:
    payloads = []
    for ts in _generate_timestamps(rng, 900):
        hot_key_draw = rng.random()
        key = (
            "h1 cpu"
            if hot_key_draw < 0.33
            else f"{rng.choice(_HOSTS)} {rng.choice(['cpu', 'mem', 'io', 'drift'])}"
        )
        value = str(
            rng.choice([79, 80, 85, 90, 100])
            if key.endswith("cpu")
            else rng.randint(-4, 1)
        )
        if rng.random() < 0.1:
            key = rng.choice(_EDGE_CASE_KEYS)
        if rng.random() < 0.12:
            value = rng.choice(_EDGE_CASE_VALUES + _BOUNDARY_VALUES)
        payloads.append((ts, key, value))
    offsets_seconds = [0, 120, 240.000001, 540.000001, 840.000002]
    near_constant_payloads = [
        (epoch_micros(20_000 + n), "flat mem", "6" if n == 25 else "5")
        for n in range(30)
    ]
    return sorted(
        payloads
        + near_constant_payloads
        + [(epoch_micros(10_000 + s), "paced io", "1") for s in offsets_seconds],
        key=lambda p: p[0],
    )


def _generate_feed_payloads(rng: random.Random) -> list[tuple]:
    malformed = [
        None,
        "Message: 0",
        "Message: 01",
        "Message:  2",
        "message: 3",
        "Message: " + "1" * 19,
        "Message: 4\n",
    ]
    numbers = [1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 10**18 - 1]
    return [
        (
            ts,
            None,
            (
                rng.choice(malformed)
                if rng.random() < 0.15
                else f"Message: {rng.choice(numbers)}"
            ),
        )
        for ts in _generate_timestamps(rng, 250)
    ]


def _generate_topic_rows(
    rng: random.Random, topics: list[str], payloads: list[tuple]
) -> list[tuple]:
    """Convert (ts, key, value) payloads to topic rows with offset gaps, retries and redeliveries."""
    offsets = {
        (topic, partition_no): rng.choice([0, 65_500, 2**31 - 20])
        for topic in topics
        for partition_no in (0, 1)
    }
    delays = [
        None,
        0,
        0,
        1,
        MICROS_PER_SECOND,
        11 * MICROS_PER_SECOND,
        60 * MICROS_PER_SECOND,
        60 * MICROS_PER_SECOND + 1,
        86_400 * MICROS_PER_SECOND,
        -5 * MICROS_PER_SECOND,
    ]
    rows = []
    for ts, key, value in payloads:
        topic, delay = rng.choice(topics), rng.choice(delays)
        for retry in range(rng.choice([1] * 12 + [2, 3])):
            topic_partition = topic, rng.choice([0, 1])
            offsets[topic_partition] += rng.choice([1] * 15 + [2, 70, 200_000])
            sent_at = None if delay is None else ts - delay
            row = (
                *topic_partition,
                offsets[topic_partition],
                ts + retry * rng.choice([0, MICROS_PER_SECOND]),
                sent_at,
                key,
                value,
            )
            rows += [row] * rng.choice([1] * 12 + [2, 3])
    rng.shuffle(rows)
    return rows


def _generate_line(rng: random.Random) -> str:
    if rng.random() < 0.25:
        return rng.choice(
            [
                *LINE_WORDS,
                "ERROR",
                "ERROR ",
                "ERROR  h1",
                "ERROR h1\tx",
                "ERRORh1",
                "a b",
            ]
        )
    vocabulary = [
        "a",
        "a",
        "a",
        "b",
        "",
        '"q"',
        "\\",
        "%",
        "é",
        "\U0001f6a7",
        "！",
        f"w{rng.randrange(60)}",
    ]
    log_prefix = (
        [rng.choice(["ERROR", "INFO"]), rng.choice([*_HOSTS[:-1], "unknown"])]
        if rng.random() < 0.4
        else []
    )
    return " ".join(log_prefix + rng.choices(vocabulary, k=rng.randrange(6)))


def _generate_raw_bytes(rng: random.Random, text: str) -> bytes | None:
    return rng.choice(
        [text.encode()] * 10 + [None, b"", b"x\ny z\r", rng.choice(_MALFORMED_UTF8)]
    )


def _files(rng: random.Random) -> list[tuple]:
    mixed_newline_texts = [
        "".join(
            _generate_line(rng) + rng.choice(["\n", "\r\n", "\r"])
            for _ in range(n_lines)
        )
        + rng.choice(["", "a"])
        for n_lines in (3, 20, 1_200)
    ]
    host_links = "h1 h2 h1\rH1 x h2\né ｚ \U0001d4cf\nlone\r\nflat\npaced"
    texts = [
        None,
        "",
        "\n",
        "\r\n\r\n",
        "a\r\r",
        "\n\rb",
        "a\fb\u0085c",
        host_links,
        *mixed_newline_texts,
        mixed_newline_texts[0],
    ]
    return [
        (file_id, f"/logs/{file_id % 4}.log", text)
        for file_id, text in enumerate(texts)
    ]


def _generate_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    commits = [
        ("idle", "metrics", 0, None, epoch_micros(0)),
        ("enrich", "retired", 0, 5, epoch_micros(0)),
    ]
    for topic, partition_no, offset, *_ in rng.sample(messages, 25):
        next_offset = rng.choice([offset, offset, offset + 1, None, 0, 2**40])
        commit = (
            rng.choice(["enrich", "enrich", "alerts"]),
            topic,
            partition_no,
            next_offset,
            epoch_micros(rng.randrange(3)),
        )
        commits += [commit] * rng.choice([1, 2])
    return commits


def _generate_faults(rng: random.Random) -> list[tuple]:
    faults = []
    for fault_id, start in enumerate(_generate_timestamps(rng, 30)):
        end = rng.choice(
            [
                None,
                start - MICROS_PER_SECOND,
                start + 30 * MICROS_PER_SECOND,
                start + 90 * MICROS_PER_SECOND,
            ]
        )
        faults.append((fault_id, rng.choice([*_HOSTS, None, "unknown"]), start, end))
    return faults
