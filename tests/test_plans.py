"""Test each plan against its reference SQL and check its Spark physical plan."""

import re
import shutil

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import (
    data_dir,
    create_df,
    physical_plan,
    collect_sorted,
    get_scan_filters,
)
from tidetally.operators.clipping import clipped_means
from tidetally.plans.catalog import PLANS
from tidetally.plans.statements import load_statements

STATEMENTS = load_statements()

# Physical operators that compare every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    plan = physical_plan(df)
    assert not UNSCALABLE_OPERATORS.search(plan), plan
    return df


@pytest.fixture(scope="module")
def scalable_writes():
    """Patch DataFrameWriter so that intermediate writes are also checked for unscalable operators."""
    original_init = DataFrameWriter.__init__
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: original_init(writer, assert_scalable_plan(df)),
        )
        yield


@pytest.mark.parametrize("name", PLANS)
def test_empty_tables(spark, empty_dir, side_by_side, request, name):
    def check(name):
        assert PLANS[name](spark, empty_dir).collect() == []

    side_by_side(request, check)


def test_long_histograms_are_clipped_without_row_at_a_time_udfs(spark, scalable_writes):
    readings_df = create_df(
        spark,
        [("k", value) for value in [0, 1] * 10 + [1000]],
        "msg_key STRING, reading INT",
    )
    assert collect_sorted(
        assert_scalable_plan(clipped_means(readings_df, short_histogram=2))
    ) == [("k", 21, 20, 1, 0.5, 0, 1)]


@pytest.mark.parametrize(
    "name", ["indexed_word_search", "approx_word_lookup", "approx_distinct_words"]
)
def test_materialized_summaries_are_queryable_without_source_data(
    spark, awkward_dir, tmp_path, name
):
    initial_rows = collect_sorted(
        PLANS[name](spark, awkward_dir, str(tmp_path / "summary"))
    )
    shutil.copy(f"{awkward_dir}/watch_terms.parquet", tmp_path)
    rerun_df = PLANS[name](spark, str(tmp_path), str(tmp_path / "summary"))
    assert initial_rows and collect_sorted(rerun_df) == initial_rows
    if name == "indexed_word_search":
        assert "bucket" in get_scan_filters(rerun_df)["PartitionFilters"]


def test_scalability_check_detects_cross_join(spark, scalable_writes, tmp_path):
    with pytest.raises(AssertionError, match="NestedLoop"):
        spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(
            str(tmp_path / "pairs")
        )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("busiest_hosts", {"ts", "msg_key"}),
        ("trending_words", {"ts", "line"}),
        ("offset_gaps", {"topic", "partition_no", "msg_offset", "ts"}),
        ("smoothed_average", {"ts", "msg_key", "msg_value"}),
    ],
)
def test_scans_prune_unused_columns(spark, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        physical_plan(PLANS[name](spark, data_dir("sf0.001"))),
    )
    assert {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    } == columns
