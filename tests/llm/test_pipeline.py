"""Test the pipeline stages and the invariants shared by all corpus queries."""

import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import data_dir, create_df, physical_plan
from tidetally.llm import queries

NATIVE_QUERIES = (
    queries.secret_findings,
    queries.license_notices,
    queries.deduplicated_lines,
    queries.source_mix,
)
NON_NATIVE_QUERIES = (
    queries.piece_round_trip,
    queries.near_duplicate_groups,
    queries.token_file_checksums,
    queries.nearest_vectors,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.conversation_prefixes,
    queries.resampled_documents,
    queries.similar_text_classes,
    corpus_pipeline.run,
)
QUERIES = {query.__name__: query for query in (*NATIVE_QUERIES, *NON_NATIVE_QUERIES)}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
        "pages": "page_id BIGINT, url STRING",
        "benchmark": "item_id BIGINT, text STRING",
        "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    }
    for name, schema in schemas.items():
        create_df(spark, [], schema).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_queries_return_no_rows_for_empty_tables(
    spark, empty_corpus, side_by_side, request, name
):
    def check(name):
        assert QUERIES[name](spark, empty_corpus).collect() == []

    side_by_side(request, check)


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, monkeypatch, query):
    plans = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: plans.append(physical_plan(df)) or original_init(writer, df),
    )
    plans.append(physical_plan(query(spark, data_dir("sf0.001"))))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows(spark, side_by_side, request, name):
    def check(name):
        docs = create_documents_df(
            spark, [*edge_case_rows(), (60, generate_text(6, 50), None, None)]
        )
        result_df = STAGES[name](spark, docs, "")
        if name == corpus_pipeline.STAGES[-1][0]:
            assert result_df.count() == docs.count()
        else:
            assert result_df.dtypes == docs.dtypes
            assert {row["key"] for row in result_df.collect()} == {"extra"}

    side_by_side(request, check)


def test_pipeline_end_to_end(spark, tmp_path, monkeypatch):
    clean_texts = [generate_text(seed, 240) for seed in range(30)]
    footer = generate_text(77, 36)
    near_duplicate = clean_texts[2].replace("\n", " ").replace(" of ", " off ", 1)
    # Synthetic cases: a low-quality text, two texts sharing a footer, an exact duplicate and a near duplicate.
    dirty_texts = [
        clean_texts[0].upper(),
        f"{generate_text(78, 60)}\n{footer}",
        f"{generate_text(79, 60)}\n{footer}",
        clean_texts[1],
        near_duplicate,
    ]
    # This near duplicate keeps its line breaks, so line_dedup removes its unedited lines before near_dedup runs.
    dirty_texts.append(clean_texts[3].replace(" of ", " off ", 1))
    docs = create_documents_df(
        spark,
        [
            (*row, "en", "ab"[row[0] % 2])
            for row in assign_doc_ids([*clean_texts, *dirty_texts])
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def run_stage(name, input_df):
        STAGES[name](spark, input_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        return output_df, {row.doc_id: row for row in output_df.collect()}

    docs, rows_by_id = run_stage("quality_rules", docs)
    assert set(range(35)) - set(rows_by_id) == {30}
    docs, rows_by_id = run_stage("line_dedup", docs)
    assert set(range(35)) - set(rows_by_id) == {30, 33}
    assert (
        rows_by_id[31].text == dirty_texts[1]
        and rows_by_id[32].text == generate_text(79, 60)
        and rows_by_id[32].n_chars == len(generate_text(79, 60))
    )
    assert len(split_words(rows_by_id[35].text)) <= 36
    docs, rows_by_id = run_stage("near_dedup", docs)
    assert set(range(36)) - set(rows_by_id) == {30, 33, 34, 35}
    n_words_before = sum(len(split_words(row.text)) for row in rows_by_id.values())
    docs, _ = run_stage("source_mixing", docs)
    assert sum(len(split_words(row.text)) for row in docs.collect()) == pytest.approx(
        1.5 * n_words_before, rel=0.02
    )

    checksums_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        checksums_df, map(tuple, docs.selectExpr("doc_id", "sha2(text, 256)").collect())
    )

    # A resumed run must skip the four stages already written above.
    *completed_stages, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, None) for name, _ in completed_stages), last_stage],
    )
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), output=str(tmp_path))
    assert_same_rows(
        resumed_df.select(*checksums_df.columns), map(tuple, checksums_df.collect())
    )
