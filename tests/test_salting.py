"""Test salting of hot keys based on their row counts, with Spark's built-in skew handling disabled."""

import pytest

from tests.support import create_df, collect_sorted
from tidetally.functions.periods import Timing
from tidetally.operators.salting import join_salted

NUM_TASKS = 30
NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def unaided(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", str(NUM_TASKS))
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_with_inaccurate_counts(as_if_large, how):
    left_df = create_df(
        as_if_large,
        [(key, n) for key in ("a", "b", "c", "d", None) for n in range(50)],
        "key STRING, id INT",
    )
    right_rows = [("a", 900, 1), ("b", 0, 2), ("c", None, 3), ("e", 700, 4)]
    right_df = create_df(as_if_large, right_rows, "key STRING, n INT, fact INT")
    expected_df = left_df.join(right_df.drop("n"), "key", how)
    assert collect_sorted(
        join_salted(left_df, right_df, ["key"], "n", ["id"], how)
    ) == collect_sorted(expected_df)
