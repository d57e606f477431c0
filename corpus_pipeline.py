"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but
the last preserve the schema of ``docs``, including extra columns. The first stage drops null and empty
texts; if passed directly to a later stage, they are retained until source mixing, which drops documents
with no words. See each operator's docstring for how it handles null ids, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.llm import mixing, pieces, quality
from tidetally.llm.columns import WORD_PATTERN, document_key
from tidetally.llm.near_duplicates import drop_near_duplicates
from tidetally.llm.queries import PIECE_MODEL, read_corpus_table, get_tokenizer_path
from tidetally.llm.repeated_lines import remove_repeated_lines
from tidetally.sinks.tables import appearing_whole
from tidetally.sources.tables import table_path
from tidetally.storage import SharedPath, broadcast_if_few, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or atypical for their language."""
    return quality.filter_by_quality(docs)


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line spans seen earlier. Drop a document only if the removal leaves it with no words."""
    text = F.col("text")
    is_modified = F.col("n_removed") > 0
    deduped_df = remove_repeated_lines(docs).filter(
        ~is_modified | text.rlike(WORD_PATTERN)
    )
    doc = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars",
            F.when(is_modified, F.length(text)).otherwise(F.col("doc.n_chars")),
        )
    return deduped_df.select(doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% similarity on five-word shingles).

    Line deduplication reduces a near duplicate to its edited lines, which no longer resemble the
    original. Trimmed documents are therefore also compared using their original text from ``sf_dir``.
    """
    has_corpus = SharedPath(spark, table_path(sf_dir, "documents")).exists()
    return drop_near_duplicates(
        docs,
        uncut=(
            _recover_original_text(docs, read_corpus_table(spark, sf_dir))
            if has_corpus
            else None
        ),
    )


def _recover_original_text(docs: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return (doc_id, text, uncut_text) for modified documents whose lines all occur in their original text."""
    doc_keys, corpus_keys = (
        df.select(document_key().alias("key")) for df in (docs, corpus_df)
    )
    modified_ids = broadcast_if_few(
        materialize(doc_keys.subtract(corpus_keys).select("key.doc_id"))
    )
    modified_df, original_df = (
        df.select("doc_id", "text").join(modified_ids, "doc_id", "left_semi")
        for df in (docs, corpus_df)
    )
    joined_df = modified_df.distinct().join(
        original_df.distinct().withColumnRenamed("text", "uncut_text"), "doc_id"
    )
    return materialize(
        joined_df.filter(
            F.size(F.array_except(F.split("text", "\n"), F.split("uncut_text", "\n")))
            == 0
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their doc_id."""
    sizes = mixing.document_sizes(docs, "source")
    return mixing.balance(sizes, {"source": mixing.source_targets(sizes)}).apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, with checksums of the ids and the decoded text."""
    return pieces.round_trip(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Results are written to ``<output>/<stage>``, and a rerun resumes after the last completed stage.
    Without ``output``, they are written to scratch space in the shared directory.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if output is None:
            docs = materialize(stage(spark, docs, sf_dir))
            continue
        output_path = SharedPath(spark, output) / name
        if not output_path.names():
            with appearing_whole(output_path) as staging_path:
                materialize(stage(spark, docs, sf_dir), staging_path)
        docs = spark.read.parquet(str(output_path))
    return docs
