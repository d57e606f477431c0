"""Test delivery through a user-supplied sender, including its lifecycle and guarantees under failure."""

import time

import pytest

from tests.made_up import add_stream_file
from tests.support import create_df, collect_sorted
from tests.test_enrichment import ROWS
from tidetally import jobs
from tidetally.operators import messages
from tidetally.sources.tables import MESSAGES_SCHEMA

# The first record is delivered three times.
EXPECTED_COPIES = sorted([(row[2], 1) for row in ROWS] + [(1, 2), (1, 3)])


@pytest.fixture
def send(spark, tmp_path):
    add_stream_file(tmp_path / "inbox", "host_messages", [*ROWS, ROWS[0], ROWS[0]])

    def run_delivery(sender, **options):
        args = str(tmp_path / "inbox"), "metrics", sender, str(tmp_path / "job")
        jobs.deliver_enriched(spark, *args, once=True, **{"senders": 3, **options})

    return run_delivery


def wait_for_closed_sessions(sender):
    """Wait for all sessions to close and return them. An aborted Spark task may close its session late."""
    deadline = time.monotonic() + 10
    while any(calls[-1][0] != "close" for calls in sender.sessions()):
        assert time.monotonic() < deadline, "a sender was left open"
        time.sleep(0.1)
    return sender.sessions()


def test_duplicates_of_hot_record_are_numbered_across_blocks(as_if_large, monkeypatch):
    monkeypatch.setattr(messages, "_COPIES_PER_BLOCK", 4)
    numbered_df = messages.with_copy_numbers(
        create_df(as_if_large, [ROWS[0]] * 13 + [ROWS[1]] * 4, MESSAGES_SCHEMA)
    )
    expected = [(1, n) for n in range(1, 14)] + [(2, n) for n in range(1, 5)]
    assert collect_sorted(numbered_df.select("msg_offset", "copy_no")) == expected
