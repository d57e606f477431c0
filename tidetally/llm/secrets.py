"""Incremental secret scanning across all file versions, using only built-in Spark functions.

Each text is identified by its SHA-256 hash (the blob id). The ledger records every scanned
(blob, rule version) pair along with its findings, so a rule only runs on blobs that its current
version has not scanned yet, regardless of their paths or how often they occur.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidetally.llm.columns import sanitize_text
from tidetally.storage import MAX_BROADCAST_ROWS, SharedPath, materialize

_LEDGER_SCHEMA = "blob_id BINARY, rule_versions ARRAY<STRING>, spans ARRAY<STRUCT<rule_version: STRING, start: INT, end: INT>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of ``pattern``.

    Capture group ``group`` holds the secret and must end the match. Secrets shorter than ``min_length`` are
    dropped. A finding spans the secret or, with ``whole_match``, the full match including the keyword prefix.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Fingerprint of the rule definition, so editing a rule triggers a full rescan with it."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Well-known credential formats that can be detected without a preceding keyword.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+",
    ),
    Rule(
        "service_token",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}",
    ),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 4),
)
RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """Scan history stored in a shared folder. Each scan atomically appends one part."""

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def entries(self) -> DataFrame:
        """Return (blob_id, rule_versions, spans): the rules each scan ran on a blob and the spans they matched."""
        part_paths = [str(self.folder / name) for name in self.folder.names()]
        return self.folder.spark.read.schema(_LEDGER_SCHEMA).parquet(*part_paths)

    def append(self, entries: DataFrame) -> None:
        with self.folder.workspace() as staging_dir:
            entries.write.parquet(str(staging_dir / "part"))
            (staging_dir / "part").rename(self.folder / f"scan-{uuid.uuid4().hex}")


def scan_secrets(
    versions: DataFrame,
    ledger_folder: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan (*keys, text) rows, such as (path, commit, text), and return (*keys, blob_id, findings).

    ``findings`` lists (kind, start, end) in code points, end exclusive, sorted by start and then by position
    in ``rules``. It is empty for null or empty text. Texts are never truncated. Rows with null or
    duplicate keys are preserved, and empty input yields empty output. Other columns are ignored,
    regardless of their names. The ledger stores only offsets, never the secrets themselves.
    """
    ledger = BlobLedger(SharedPath(versions.sparkSession, ledger_folder))
    texts = versions.select(
        F.struct(*keys).alias("path"), sanitize_text().alias("text")
    )
    hashed = texts.withColumn("blob_id", F.unhex(F.sha2("text", 256)))
    paths = materialize(hashed.drop("text"))

    unscanned = materialize(_find_unscanned_blobs(paths, ledger.entries(), rules))
    if n_unscanned := unscanned.count():
        # Few blobs are new after the initial scan, so filter out the rest before shuffling any text.
        if n_unscanned <= min(MAX_BROADCAST_ROWS, paths.count() // 2):
            hashed = hashed.join(
                F.broadcast(unscanned.select("blob_id")), "blob_id", "left_semi"
            )
        spans = _scan(
            hashed.join(unscanned.hint("shuffle_hash"), ["blob_id", "path"]), rules
        )
        ledger.append(unscanned.drop("path").join(spans, "blob_id", "left"))

    # Materialize separately so Spark can split the skewed join partitions of very common blobs.
    findings = materialize(_collect_findings(ledger.entries(), rules))
    return paths.join(findings, "blob_id", "left").select(
        "path.*",
        F.lower(F.hex("blob_id")).alias("blob_id"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def _find_unscanned_blobs(
    paths: DataFrame, entries: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return (blob_id, path, rule_versions): one source path per blob and the rule versions still to run."""
    blobs = paths.groupBy("blob_id").agg(F.min("path").alias("path"))
    scanned = entries.groupBy("blob_id").agg(
        F.flatten(F.collect_list("rule_versions")).alias("done")
    )
    missing_versions = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("done", F.array())
    )
    pending = blobs.join(scanned, "blob_id", "left").select(
        "blob_id", "path", missing_versions.alias("rule_versions")
    )
    return pending.filter(F.size("rule_versions") > 0)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run each blob's pending rules and return (blob_id, spans) for blobs with findings.

    Spark can extract matches and the gaps between them but not their offsets, so each end offset is
    computed as a running sum of those lengths.
    """
    by_rule = blobs.select("blob_id", F.inline(F.array(*map(_match_rule, rules))))
    matches = by_rule.select(
        "blob_id",
        "rule_version",
        "min_length",
        F.posexplode("lengths").alias("number", "length"),
    )
    # Input rows with the same path and text are each scanned, so deduplicate their matches.
    matches = matches.repartition("blob_id").dropDuplicates(
        ["blob_id", "rule_version", "number"]
    )
    end = (
        F.sum("length.advance")
        .over(Window.partitionBy("blob_id", "rule_version").orderBy("number"))
        .cast("int")
    )
    valid_matches = matches.withColumn("end", end).filter(
        F.col("length.secret") >= F.col("min_length")
    )
    span = F.struct(
        "rule_version", (F.col("end") - F.col("length.span")).alias("start"), "end"
    )
    return valid_matches.groupBy("blob_id").agg(F.collect_list(span).alias("spans"))


def _match_rule(rule: Rule) -> Column:
    text = F.col("text")

    def compute_lengths(match: Column) -> Column:
        advance = F.length(match["gap"]) + F.length(match["whole"])
        span = F.length(match["whole" if rule.whole_match else "secret"])
        return F.struct(
            advance.alias("advance"),
            F.length(match["secret"]).alias("secret"),
            span.alias("span"),
        )

    matches = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("whole"),
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias("secret"),
    )
    should_extract = F.array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return F.struct(
        F.lit(rule.version).alias("rule_version"),
        F.lit(rule.min_length).alias("min_length"),
        F.when(should_extract, F.transform(matches, compute_lengths)).alias("lengths"),
    )


def _collect_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (blob_id, findings) for the current rules, deduplicating spans recorded by concurrent scans."""
    order = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    spans = (
        entries.select("blob_id", F.inline("spans"))
        .withColumn("rule", order.cast("int"))
        .filter(F.col("rule") > 0)
    )
    by_blob = spans.groupBy("blob_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "rule", "end"))).alias("spans")
    )
    kinds = F.lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        kind = F.element_at(kinds, span["rule"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return by_blob.select("blob_id", F.transform("spans", to_finding).alias("findings"))
