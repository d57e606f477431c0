"""Tests that check plans against hand-computed results on small synthetic inputs."""

import pytest

from tests.made_up import (
    MICROS_PER_SECOND,
    BASE_EPOCH_SECONDS,
    epoch_micros,
    make_message,
    write_tables,
)
from tests.support import collect_sorted
from tidetally.plans.catalog import PLANS


def with_partition(partition_no: int, row: tuple) -> tuple:
    return row[0], partition_no, *row[2:]


# Maps each plan name to its input tables and expected rows.
CASES = {
    "sender_retries": (
        {
            "host_messages": [
                *[make_message(5, 10, "k", None, sent=1)] * 2,
                with_partition(1, make_message(2, 10, "k", None, sent=1)),
                *[make_message(3, 100_000, "k", None, sent=1)] * 2,
                make_message(6, 11, "k", "", sent=1),
                make_message(7, 11, "k", None, sent=1, topic="other"),
                *(make_message(offset, 12, "k", "1") for offset in (8, 9)),
            ]
        },
        [
            ("metrics", 0, 3, 0, 5, 99_990 * MICROS_PER_SECOND),
            ("metrics", 1, 2, 0, 5, 0),
        ],
    ),
    "partition_load": (
        {
            "host_messages": [
                *[with_partition(3, make_message(1, 0, "é", "12"))] * 2,
                with_partition(2, make_message(1, 1.999, None, None)),
                with_partition(2, make_message(2, 2, "", "x")),
                make_message(1, 60, "k", None),
            ]
        },
        [
            ("metrics", BASE_EPOCH_SECONDS, 4, 9, 2, 2, 0.5, 3),
            ("metrics", BASE_EPOCH_SECONDS + 60, 1, 1, 1, 0, 1.0, 1),
        ],
    ),
    "feed_sequence_audit": (
        {
            "feed_messages": [
                make_message(0, 0, None, "Message: 7"),
                make_message(1, 1, None, "Message: 4"),
                make_message(2, 1, None, "Message: 1"),
                make_message(3, 1, None, "Message: 1"),
                *[make_message(4, 2, None, "Message: 02")] * 2,
                make_message(5, 2, None, None),
                make_message(6, 3, None, "Message: 1"),
            ]
        },
        [
            ("metrics", 0, 1, 0, 7, 6, 0),
            ("metrics", 1, 5, 2, 4, 2, 1),
            ("metrics", 2, 1, 0, 1, 0, 0),
        ],
    ),
    "high_cpu_episodes": (
        {
            "host_messages": [
                *(
                    make_message(n, n, "a cpu", value)
                    for n, value in enumerate(
                        ["80", "x", "99", "81", "79", "90", "90", "0"]
                    )
                ),
                make_message(5, 5, "a cpu", "90"),
                *(make_message(n, 1_000 * n, "a cpu", "+80") for n in (10, 11, 12)),
                *(make_message(n, n, "a mem", "99") for n in (20, 21, 22)),
            ]
        },
        [
            ("a cpu", 1, epoch_micros(0), epoch_micros(3), 3, 99),
            ("a cpu", 2, epoch_micros(10_000), epoch_micros(12_000), 3, 80),
        ],
    ),
    "host_sessions": (
        {
            "host_messages": [
                make_message(1, 120, "a mem", None),
                *[make_message(2, 0, "a cpu", "1")] * 2,
                make_message(3, 240.000001, "a cpu", "1"),
                make_message(4, 5, " x", "1"),
                make_message(5, 6, "  ", "1"),
            ]
        },
        [
            ("", epoch_micros(5), epoch_micros(5), 1, 1),
            ("a", epoch_micros(0), epoch_micros(120), 3, 2),
            ("a", epoch_micros(240.000001), epoch_micros(240.000001), 1, 1),
        ],
    ),
    "trending_words": (
        {
            "socket_lines": [
                (1, epoch_micros(0), "a " * 4 + "b " * 4 + "c " * 9 + "d " * 10),
                (2, epoch_micros(60), "a " * 12 + "b " * 11 + " " * 20),
                (3, epoch_micros(180), "a " * 10),
            ]
        },
        [
            (BASE_EPOCH_SECONDS, "d", 10, 0),
            (BASE_EPOCH_SECONDS + 60, "a", 12, 4),
            (BASE_EPOCH_SECONDS + 180, "a", 10, 0),
        ],
    ),
    "error_lines_with_readings": (
        {
            "socket_lines": [
                (1, epoch_micros(100), "ERROR a x"),
                (2, epoch_micros(90), "ERROR a"),
                (3, epoch_micros(100), "ERROR b"),
                (4, epoch_micros(100), "ERROR  a"),
            ],
            "host_messages": [
                make_message(1, 69.999999, "a cpu", "-9"),
                *[make_message(2, 70, "a cpu", "1")] * 2,
                make_message(3, 120, "a mem", "3"),
                make_message(4, 130, "a mem", "5"),
                make_message(5, 130.000001, "a mem", "9"),
                make_message(6, 100, "a mem", "7.0"),
            ],
        },
        [(1, "a", 4, 1, 5), (2, "a", 4, -9, 3), (3, "b", 0, None, None)],
    ),
    # Ten rows over five batches, at capacities of 8, 4 and 3: nine arrive at once, and one more eight seconds later.
    "batch_backlog_report": (
        {
            "host_messages": [
                *[make_message(1, -2, None, None)] * 9,
                make_message(2, 6, "a", "1"),
            ]
        },
        [
            *(
                (25, BASE_EPOCH_SECONDS - 3_600, 8, 9, 1, 1, 2),
                (25, BASE_EPOCH_SECONDS, 8, 1, 0, 0, 0),
            ),
            *(
                (50, BASE_EPOCH_SECONDS - 3_600, 4, 9, 5, 5, 4),
                (50, BASE_EPOCH_SECONDS, 4, 1, 0, 0, 0),
            ),
            *(
                (80, BASE_EPOCH_SECONDS - 3_600, 3, 9, 6, 6, 4),
                (80, BASE_EPOCH_SECONDS, 3, 1, 0, 0, 0),
            ),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_plan_returns_expected_rows(
    spark, tmp_path_factory, side_by_side, request, name
):
    def check(name):
        tables, expected = CASES[name]
        assert (
            collect_sorted(
                PLANS[name](spark, write_tables(tmp_path_factory.mktemp(name), tables))
            )
            == expected
        )

    side_by_side(request, check)
