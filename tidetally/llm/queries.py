"""Queries that run each corpus operator on a full table in a data directory, with production parameters."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.llm import mixing, pieces, quality, token_files
from tidetally.llm.arrays import Ragged
from tidetally.llm.columns import document_key
from tidetally.llm.id_digests import id_list_digests
from tidetally.llm.licenses import find_licenses
from tidetally.llm.metric_join import jaccard_components
from tidetally.llm.near_duplicates import SimilarityConfig, duplicate_groups
from tidetally.llm.neighbours import BitIndex
from tidetally.llm.prefix_trie import PrefixTrie, order_turns, build_prefix_trie
from tidetally.llm.repeated_lines import remove_repeated_lines
from tidetally.llm.resampling import resample
from tidetally.llm.secrets import BASE_RULES, scan_secrets
from tidetally.llm.urls import ALLOW, BLOCK, SiteRule, classify_urls
from tidetally.sources.tables import table_path
from tidetally.storage import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
NEIGHBOURS = 20
QUERY_EVERY = 20
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return checksums of both results."""
    return pieces.round_trip(
        read_corpus_table(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    ).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 80% of their four-word shingles, and keep the first of each group."""
    return duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report secret locations per document, scanning only what is not yet in ``ledger`` (a new one by default)."""
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir), ledger or new_scratch_path(spark, "ledger")
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and report each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    token_files.write_tokens(
        read_corpus_table(spark, data_dir),
        get_tokenizer_path(BYTE_TOKENIZER),
        output_dir,
        END_ID,
    )

    @F.arrow_udf("n_tokens BIGINT, ids_crc32 BIGINT")
    def summarize_tokens(ids: pa.Array) -> pa.Array:
        token_ids = Ragged.of_lists(ids)
        checksums = pa.array(
            [zlib.crc32(row.astype("<u4")) for row in token_ids.rows()], pa.int64()
        )
        return pa.record_batch(
            {"n_tokens": token_ids.lengths, "ids_crc32": checksums}
        ).to_struct_array()

    tokens = token_files.read_tokens(spark, output_dir)
    return tokens.withColumn("summary", summarize_tokens("ids")).select(
        "doc_id", "start", "summary.*"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses, with the starting word offset of each notice."""
    docs = read_corpus_table(spark, data_dir)
    notice = F.struct("first_word", "license", "containment")
    notices_by_doc = (
        find_licenses(docs)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )
    joined = docs.select(document_key().alias("key")).join(
        notices_by_doc, "key", "left"
    )
    notices = F.coalesce("notices", F.array())
    return joined.select(
        "key.doc_id",
        F.size(notices).cast("bigint").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct(notices["license"])), ",").alias(
            "licenses"
        ),
        notices.alias("notices"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for every 20th vector."""
    index = BitIndex.build(read_corpus_table(spark, data_dir, "embeddings"))
    return index.search(
        index.rows.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and return each document's remaining text."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir)).select(
        "doc.doc_id", "n_removed", "spans", "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site rule, falling back to URL blocklist patterns."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified.select("page.page_id", "host", "path", "rule", "verdict", "glob")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight to 150% of the corpus size, and report each document's contribution."""
    sizes = mixing.document_sizes(read_corpus_table(spark, data_dir), "source")
    targets = mixing.source_targets(sizes)
    copies = mixing.balance(sizes, {"source": targets}).with_copies(sizes)
    return copies.join(targets, copies["source"].eqNullSafe(targets["source"])).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics against its language's reference, and report whether it passes."""
    assessed = quality.assess_quality(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    )
    return assessed.select("doc.doc_id", "quality.*")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prefix trie of all conversations, and report the words saved by sharing each prefix."""
    return build_trie_report(
        build_prefix_trie(
            order_turns(read_corpus_table(spark, data_dir, "conversations"))
        )
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node, keyed by minimum conv_id and depth, with a checksum of the conv_ids that end there."""
    return (
        trie.with_parents()
        .join(id_list_digests(trie.ends(), "node", "conv_id"), "node", "left")
        .select(
            *(
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
                "n_leaves",
                "saved_tokens",
            ),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark texts, then sample and rank 25% of them."""
    resampled = resample(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return resampled.select("key.doc_id", "n_features", "weight", "score", "rank")


def similar_text_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label connected components of documents with exact Jaccard similarity of at least 80% on five-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir))
